"""Exactly-once behaviour of the incremental and streaming jobs across stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from citelake import jobs
from citelake.operators import gold
from citelake.plans import incremental
from citelake.plans.store import LakeStore
from citelake.sources import tables
from citelake.streaming import tickets as st

TICKET_SCHEMA = tables.BRONZE_SCHEMAS["speeding_tickets"]


def _split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet files, each by its own write (one arrival each)."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _multiset(df):
    return sorted(map(lambda r: tuple("" if v is None else str(v) for v in r), df.collect()))


def test_incremental_ingest_twice_and_after_partial_run(spark, sf001):
    store = LakeStore(spark, tempfile.mkdtemp(prefix="incr-"))
    base = tables.read_tickets(spark, sf001)
    landed = tables.read_landing_files(spark, sf001)
    # A stopped run: only one of the new files was appended.
    first_file = incremental.new_ticket_files(store, base, landed).orderBy("file_name").limit(1)
    assert incremental.append_new_ticket_files(store, base, first_file)["files"] == 1
    incremental.append_new_ticket_files(store, base, landed)
    again = incremental.append_new_ticket_files(store, base, landed)
    assert again == {"files": 0, "rows": 0}
    expected = base.unionByName(jobs.ingest_bronze_tickets(spark, sf001))
    assert _multiset(incremental.ticket_table(store, base)) == _multiset(expected)


def test_upsert_people_keeps_latest_and_is_idempotent(spark):
    store = LakeStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    cols = "id string, first_name string, last_name string, profession string, date_of_birth string, source_file string, arrived_at timestamp"
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    # Made-up people rows: a changed record, a tie on arrival and a new id.
    base = spark.createDataFrame(
        [("1", "A", "B", "Baker", "1990-01-01", "f1", t1), ("2", "C", "D", "Nurse", None, "f1", t1),
         ("2", "C", "D", "Police Officer", None, "f2", t1), ("3", "E", "F", None, None, "f1", t1)],
        cols,
    )
    incremental.upsert_people(store, base)
    updates = spark.createDataFrame(
        [("1", "A", "Bee", "police officer", "1990-01-01", "f3", t2), ("4", "G", "H", "Cook", None, "f3", t2)], cols
    )
    incremental.upsert_people(store, updates)
    incremental.upsert_people(store, updates)
    rows = {r["id"]: r for r in incremental.silver_people_latest(store).collect()}
    assert sorted(rows) == ["1", "2", "3", "4"]
    assert rows["1"]["last_name"] == "Bee" and rows["1"]["is_officer"] is True
    assert rows["2"]["profession"] == "POLICE OFFICER"
    assert rows["3"]["profession"] is None


def test_streaming_counts_and_dedup_survive_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    raw = tables.read_tickets(spark, sf001)
    parts = _split_into_files(raw, os.path.join(folder, "staged"), 4)
    source = os.path.join(folder, "source")
    os.makedirs(source)

    def arrive(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(source, f"file{i}.parquet"))

    out_counts, out_dedup = os.path.join(folder, "counts"), os.path.join(folder, "dedup")
    ck_counts, ck_dedup = os.path.join(folder, "ck_counts"), os.path.join(folder, "ck_dedup")

    def run_once():
        stream = st.table_stream(spark, source, "*.parquet", TICKET_SCHEMA, max_files_per_trigger=1)
        st.run_to_end(st.complete_to_table(st.monthly_counts_stream(stream), out_counts, ck_counts))
        stream = st.table_stream(spark, source, "*.parquet", TICKET_SCHEMA, max_files_per_trigger=1)
        st.run_to_end(st.dedup_ticket_stream(stream, out_dedup, ck_dedup))

    arrive(0)
    arrive(1)
    run_once()
    run_once()
    arrive(2)
    arrive(3)
    run_once()
    expected_counts = gold.monthly_ticket_counts(jobs.silver_tickets(spark, sf001))
    assert _multiset(spark.read.parquet(out_counts)) == _multiset(expected_counts.select("ticket_year", "ticket_month_str", "ticket_count"))
    dedup = spark.read.parquet(out_dedup)
    assert _multiset(dedup) == _multiset(raw.select(*tables.TICKET_COLUMNS).distinct())


def test_stream_jobs_read_table_folders(spark, sf001):
    # The same raw tables written as Spark folders of part files instead of single files.
    folder = tempfile.mkdtemp(prefix="table-folders-")
    for name in ("people", "automobiles", "speeding_tickets", "batch_files", "landing_files"):
        tables.read_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    from citelake.streaming import jobs as stream_jobs

    got = stream_jobs.stream_monthly_counts(spark, folder)
    assert _multiset(got) == _multiset(jobs.monthly_ticket_counts(spark, sf001))
    assert stream_jobs.stream_ingest_tickets(spark, folder).count() == jobs.ingest_bronze_tickets(spark, sf001).count()


def test_store_write_replaces_every_partition(spark):
    store = LakeStore(spark, tempfile.mkdtemp(prefix="replace-"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, p string"), "gold", "t", partition_by=["p"])
        store.write(spark.createDataFrame([(3, "a")], "k int, p string"), "gold", "t", partition_by=["p"])
        assert sorted(tuple(r) for r in store.read("gold", "t").collect()) == [(3, "a")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_landing_folder_stream_loads_each_file_once(spark):
    # Ticket files made up for the test land in a folder between two runs of the query.
    landing = tempfile.mkdtemp(prefix="landing-stream-")
    root = tempfile.mkdtemp(prefix="landing-sink-")
    store = LakeStore(spark, root)

    def land(name, plates):
        body = '{"speeding_tickets": [' + ", ".join(f'{{"license_plate": "{p}", "officer_id": "1"}}' for p in plates) + "]}"
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(body)

    def run():
        stream = st.landing_folder_stream(spark, landing, "speeding_tickets")
        st.run_to_end(st.ingest_ticket_stream(stream, store, os.path.join(root, "_checkpoint")))
        return sorted(r["license_plate"] for r in spark.read.schema(TICKET_SCHEMA).parquet(store.path("bronze", "speeding_tickets")).collect())

    land("b1_speeding_tickets_1.json", ["A", "B"])
    land("b1_people_1.csv", ["X"])
    assert run() == ["A", "B"]
    land("b2_speeding_tickets_1.json", ["C"])
    land("._b2_speeding_tickets_2.json", ["HIDDEN"])
    assert run() == ["A", "B", "C"]
    assert run() == ["A", "B", "C"]


def test_stream_counts_over_an_empty_table(spark, sf001):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in ("people", "automobiles", "speeding_tickets", "batch_files", "landing_files"):
        tables.read_table(spark, sf001, name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    from citelake.streaming import jobs as stream_jobs

    counts = stream_jobs.stream_monthly_counts(spark, folder)
    assert counts.count() == 0
    assert counts.columns == ["ticket_year", "ticket_month_str", "ticket_count"]
    fees = stream_jobs.stream_owner_fees(spark, folder)
    assert fees.count() == 0
    assert fees.columns == ["person_id", "full_name", "tickets", "total_fees_paid"]
