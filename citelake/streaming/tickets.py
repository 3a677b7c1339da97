"""Streaming ticket queries: ingest, deduplication, running counts and watermarked windows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelake.operators import gold, silver
from citelake.plans.store import LakeStore
from citelake.sources import tickets_json
from citelake.sources.bodies import CORRUPT, FILE
from citelake.sources.landing import select_landing
from citelake.sources.tables import TICKET_COLUMNS

log = logging.getLogger(__name__)

LANDING_SCHEMA = "file_name string, body string"


def table_stream(spark: SparkSession, folder: str, name_glob: str, schema, max_files_per_trigger: int | None = None):
    """Stream the Parquet files named ``name_glob`` at the top of ``folder``, each file once."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_folder_stream(spark: SparkSession, folder: str, entity: str, max_files_per_trigger: int | None = None):
    """Stream one entity's batch files as they land in a folder on storage: file_name, body.

    Only top-level names matching the entity glob are read (Spark's listing
    skips hidden names); each file is read once, tracked by the checkpoint of
    the query that consumes the stream.
    """
    from citelake.functions.patterns import ENTITY_PATTERNS

    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", ENTITY_PATTERNS[entity])
        .option("recursiveFileLookup", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    return raw.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.decode("content", "UTF-8").alias("body"),
    )


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Ingest


def ingest_ticket_stream(
    landing: DataFrame, store: LakeStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving ticket JSON file to the bronze ticket table, exactly once.

    Corrupt files are counted per micro-batch (observed metric ``corrupt_files``
    in the query progress) before the records are unnested.
    """
    files = tickets_json.parse_ticket_files(select_landing(landing, "speeding_tickets"))
    status = F.col("status")
    files = files.observe("ticket_files", F.count_if(status.isin(FILE, CORRUPT)).alias("files"), F.count_if(status == CORRUPT).alias("corrupt_files"))
    rows = tickets_json.ticket_rows(files)
    writer = rows.writeStream.format(store.fmt).outputMode("append").option("path", store.path("bronze", "speeding_tickets"))
    return _start(writer, checkpoint, available_now)


def observed_totals(query: StreamingQuery, name: str) -> dict:
    """Sum of one observed metric set over the query's recent progress reports."""
    totals: dict = {}
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(name)
        if metrics:
            for key, value in metrics.asDict().items():
                totals[key] = totals.get(key, 0) + (value or 0)
    return totals


# Deduplication


def dedup_ticket_stream(tickets: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Emit each distinct ticket record once, however far apart its copies arrive.

    Without a watermark the seen-record state is kept for the life of the
    query (a RocksDB state store keeps it off-heap at scale).
    """
    distinct = tickets.select(*TICKET_COLUMNS).dropDuplicates(list(TICKET_COLUMNS))
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", output_path)
    return _start(writer, checkpoint, available_now)


# Running aggregates


def _overwrite_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def complete_to_table(aggregate: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Keep a streaming aggregate's full result in a table, replaced on every micro-batch.

    Replacing the whole result makes a replayed batch harmless, so the table
    is exact after a restart from the checkpoint.
    """
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(_overwrite_batches(output_path))
    return _start(writer, checkpoint, available_now)


def monthly_counts_stream(tickets: DataFrame) -> DataFrame:
    """Running ticket count per (ticket_year, ticket_month_str) of the cleaned stream, no watermark."""
    return gold.monthly_ticket_counts(silver.clean_tickets(tickets))


def officer_counts_stream(tickets: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Running tickets per officer.

    The state holds one count per issuer id, summed before the shuffle; the static officer roster joins the
    counts, not the tickets, and a person listed twice counts twice, as in the batch query.
    """
    roster = silver.officers(silver_people).groupBy(F.col("id").alias("officer_id"), "full_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        silver.clean_tickets(tickets)
        .groupBy("officer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(roster, "officer_id", "inner")
        .select("officer_id", "full_name", (F.col("n") * F.col("rows")).alias("tickets_issued"))
    )


def plate_fees_stream(tickets: DataFrame) -> DataFrame:
    """Running tickets and fees per plate: summed before the shuffle, so a hot plate is one row per task."""
    return silver.clean_tickets(tickets).groupBy("license_plate").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("ticket_fee").cast("long").alias("total_fees")
    )


# Event-time windows with a watermark


def windowed_counts(events: DataFrame, delay: str = "30 days", window: str = "1 day") -> DataFrame:
    """Tickets per event-time window; tickets older than the watermark when they arrive are dropped."""
    return (
        events.withWatermark("ticket_time", delay)
        .groupBy(F.window("ticket_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("tickets"))
        .select(F.to_date(F.col("w.start")).alias("window_start"), "tickets")
    )


def _append_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes its own partition, so a replayed batch replaces itself.
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def updates_to_table(aggregate: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Record the rows updated in each micro-batch, one partition per batch id."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(_append_batches(output_path))
    return _start(writer, checkpoint, available_now)


def latest_updates(spark: SparkSession, output_path: str, key: str) -> DataFrame:
    """The last value recorded for every key of an update-mode table.

    ``max_by`` is a partial aggregate, so a key updated in many batches is
    reduced before the shuffle.
    """
    updates = spark.read.parquet(output_path)
    value_cols = [c for c in updates.columns if c not in (key, "batch_id")]
    best = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v")
    return updates.groupBy(key).agg(best).select(key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def arrival_events(silver_tickets: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Dated tickets with the arrival time of their file, excluding times after their own arrival."""
    files = batch_files.select(F.col("file_name").alias("source_file"), "arrived_at")
    return (
        silver_tickets.where(F.col("ticket_time").isNotNull())
        .select("source_file", "ticket_time")
        .join(files, "source_file", "inner")
        .where(F.col("ticket_time") <= F.col("arrived_at"))
        .withColumn("arrival_batch", F.date_format("arrived_at", "yyyy"))
    )
