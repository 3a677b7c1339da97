"""Runnable streaming jobs over a folder of raw tables.

Each job streams a raw table file of the folder to the end (available-now
trigger), then returns the query's final output read back from storage.
Checkpoints and outputs live under the session's shared checkpoint folder,
in a sub-folder per job and input folder, so running a job again resumes
from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake import jobs
from citelake.operators import gold
from citelake.plans.store import LakeStore
from citelake.session import work_root
from citelake.sources import tables
from citelake.streaming import tickets as st

log = logging.getLogger(__name__)

TICKET_SCHEMA = tables.BRONZE_SCHEMAS["speeding_tickets"]


def _root(spark: SparkSession, job: str, base_dir: str) -> str:
    """Checkpoint and output folder of a stream job over one data folder.

    A checkpoint only fits the query that wrote it, so the job name also
    names the query's sink layout; a changed query gets a new name.
    """
    return work_root(spark, "streams", job, jobs.data_key(base_dir))


def _table_stream(spark: SparkSession, base_dir: str, table: str, schema) -> DataFrame:
    """Stream a raw table of the folder, whether it is one Parquet file or a folder of them."""
    path = tables.table_path(base_dir, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path)):
        return st.table_stream(spark, base_dir, os.path.basename(path), schema)
    return spark.readStream.schema(schema).parquet(path)


def _committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` committed (left its _SUCCESS marker)."""
    try:
        spark.read.format("binaryFile").load(folder.rstrip("/") + "/_SUCCESS").select("length").collect()
        return True
    except AnalysisException:
        return False


def _read_result(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored result of a stream, or an empty table of its schema when no batch wrote one."""
    if _committed(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _ticket_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_stream(spark, base_dir, "speeding_tickets", TICKET_SCHEMA)


def stream_ingest_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket JSON files streamed from the landing table into the bronze ticket table."""
    root = _root(spark, "ingest_tickets", base_dir)
    store = LakeStore(spark, root)
    landing = _table_stream(spark, base_dir, "landing_files", st.LANDING_SCHEMA)
    query = st.run_to_end(st.ingest_ticket_stream(landing, store, os.path.join(root, "_checkpoint")))
    log.info("stream ingest: %s", st.observed_totals(query, "ticket_files"))
    return spark.read.schema(TICKET_SCHEMA).parquet(store.path("bronze", "speeding_tickets")).select(
        *TICKET_SCHEMA.fieldNames()
    )


def stream_dedup_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw ticket record of the stream, emitted once."""
    root = _root(spark, "dedup_tickets", base_dir)
    out = os.path.join(root, "distinct")
    st.run_to_end(st.dedup_ticket_stream(_ticket_stream(spark, base_dir), out, os.path.join(root, "_checkpoint")))
    schema = ", ".join(f"{c} string" for c in tables.TICKET_COLUMNS)
    return spark.read.schema(schema).parquet(out)


def stream_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ticket counts kept current over the ticket stream."""
    root = _root(spark, "monthly_counts", base_dir)
    out = os.path.join(root, "result")
    agg = st.monthly_counts_stream(_ticket_stream(spark, base_dir))
    st.run_to_end(st.complete_to_table(agg, out, os.path.join(root, "_checkpoint")))
    return _read_result(spark, out, agg.schema)


def stream_officer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-officer ticket counts kept current over the ticket stream and the static roster."""
    root = _root(spark, "officer_counts", base_dir)
    out = os.path.join(root, "result")
    agg = st.officer_counts_stream(_ticket_stream(spark, base_dir), jobs.silver_people(spark, base_dir))
    st.run_to_end(st.complete_to_table(agg, out, os.path.join(root, "_checkpoint")))
    return _read_result(spark, out, agg.schema)


def stream_owner_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-owner tickets and total fees kept current over the ticket stream and static vehicles and people.

    The stream keeps totals per plate and writes those that a micro-batch changed (update mode). Vehicles
    and people join the latest totals when the result is read, so no join sees single tickets.
    """
    root = _root(spark, "plate_fees_updates", base_dir)
    out = os.path.join(root, "updates")
    agg = st.plate_fees_stream(_ticket_stream(spark, base_dir))
    st.run_to_end(st.updates_to_table(agg, out, os.path.join(root, "_checkpoint")))
    try:
        latest = st.latest_updates(spark, out, "license_plate")
    except AnalysisException:
        # No micro-batch recorded an update: the ticket stream was empty.
        latest = spark.createDataFrame([], agg.schema)
    owned = gold.with_owners(latest, jobs.silver_automobiles(spark, base_dir), jobs.silver_people(spark, base_dir))
    return owned.groupBy("person_id", "full_name").agg(
        F.sum("tickets").alias("tickets"), F.sum("total_fees").alias("total_fees_paid")
    )


def stream_windowed_counts_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ticket counts with a 30-day watermark, replaying tickets in the order their files arrived.

    Tickets are staged by arrival year and fed to the stream one year per
    micro-batch; a ticket more than 30 days older than the latest ticket
    time already seen is dropped as too late. Result: window_start, tickets.
    """
    root = _root(spark, "windowed_counts_by_arrival_year", base_dir)
    staged_path = os.path.join(root, "staged")
    source = os.path.join(root, "source")
    out = os.path.join(root, "result")
    events = st.arrival_events(jobs.silver_tickets(spark, base_dir), tables.read_batch_files(spark, base_dir))
    events.write.mode("overwrite").partitionBy("arrival_batch").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    batches = [r[0] for r in staged.select("arrival_batch").distinct().orderBy("arrival_batch").collect()]
    schema = "source_file string, ticket_time timestamp, arrived_at timestamp, arrival_batch string"

    def feed(batch: str) -> None:
        # A batch whose write committed before a restart is not fed again; one
        # that did not commit is rewritten (its files were never visible).
        target = os.path.join(source, f"arrival_batch={batch}")
        if not _committed(spark, target):
            staged.where(F.col("arrival_batch") == batch).drop("arrival_batch").write.mode("overwrite").parquet(target)

    if not batches:
        return spark.createDataFrame([], "window_start date, tickets bigint")
    feed(batches[0])
    stream = spark.readStream.schema(schema).parquet(source)
    query = st.updates_to_table(
        st.windowed_counts(stream), out, os.path.join(root, "_checkpoint"), available_now=False
    )
    try:
        query.processAllAvailable()
        for batch in batches[1:]:
            feed(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    return st.latest_updates(spark, out, "window_start")
