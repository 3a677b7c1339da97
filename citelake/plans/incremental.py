"""Incremental loads: append newly landed ticket files, and upsert people by id.

Ticket files are appended exactly once. The ticket table is the already
loaded base table plus an increments table partitioned by ``source_file``;
new rows are written with dynamic partition overwrite, so writing a file
replaces only that file's partition. Which files are new is decided from the
table itself (its ``source_file`` values), so a run stopped at any point is
simply run again: a file whose partition was committed is skipped, and one
whose write did not commit is written again, whole. A periodic compaction
can fold increments into the base.

People are upserted by id into a table hash-partitioned into buckets of ids.
Only the buckets that receive updates are recomputed and replaced; every
other id's row is left untouched on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.operators.silver import clean_people
from citelake.plans.store import LakeStore
from citelake.sources import people_csv, tickets_json
from citelake.sources.landing import select_landing
from citelake.sources.tables import BRONZE_SCHEMAS, PEOPLE_COLUMNS

TICKET_INCREMENTS = ("bronze", "speeding_tickets_increments")
PEOPLE_TABLE = ("silver", "people_latest")
ID_BUCKETS = 64

_TICKET_COLUMNS = BRONZE_SCHEMAS["speeding_tickets"].fieldNames()


def _increments(store: LakeStore) -> DataFrame | None:
    return store.try_read(*TICKET_INCREMENTS)


def ticket_table(store: LakeStore, base: DataFrame) -> DataFrame:
    """The ticket table: the loaded base rows plus every appended increment."""
    table = base.select(*_TICKET_COLUMNS)
    increments = _increments(store)
    if increments is not None:
        # A file that the base has taken over since counts once.
        extra = increments.join(base.select("source_file").distinct(), "source_file", "left_anti")
        table = table.unionByName(extra.select(*_TICKET_COLUMNS))
    return table


def loaded_file_names(store: LakeStore, base: DataFrame) -> DataFrame:
    """Names of the files already in the ticket table (column ``file_name``).

    The names are read from the tables on every run, because the base may change between runs. The scan
    reads one dictionary-encoded column; the increments' names are their partition values.
    """
    names = base.select(F.col("source_file").alias("file_name")).distinct()
    increments = _increments(store)
    if increments is not None:
        names = names.unionByName(increments.select(F.col("source_file").alias("file_name")).distinct())
    return names


def new_ticket_files(store: LakeStore, base: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Selected ticket files whose name is not yet a source_file of the ticket table."""
    loaded = loaded_file_names(store, base)
    return select_landing(landing_files, "speeding_tickets").join(loaded, "file_name", "left_anti")


def append_new_ticket_files(store: LakeStore, base: DataFrame, landing_files: DataFrame) -> dict:
    """Append the rows of not-yet-loaded ticket files; returns files and rows added.

    Increments are partitioned by source file and written with dynamic
    partition overwrite, so a file is committed whole or not at all and a
    rerun after a stop writes exactly the files that are still missing. The
    new rows are checkpointed (in the session's checkpoint folder) first, so
    the write does not read the table it adds partitions to. Only new files
    become partitions; the base table is never copied.
    """
    parsed = tickets_json.parse_ticket_files(new_ticket_files(store, base, landing_files))
    staged = tickets_json.ticket_rows(parsed).select(*_TICKET_COLUMNS).checkpoint(eager=True)
    added = staged.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")).first()
    if added["rows"]:
        (
            staged.write.format(store.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .save(store.path(*TICKET_INCREMENTS))
        )
    return {"files": added["files"], "rows": added["rows"]}


# People upsert

_RECORD_ORDER = ("arrived_at", "profession", "last_name", "first_name", "date_of_birth", "source_file")


def with_arrival(rows: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Raw people rows with the arrival time of their batch file (null when unlisted)."""
    arrivals = batch_files.select(F.col("file_name").alias("source_file"), "arrived_at")
    return rows.join(arrivals, "source_file", "left").select(*PEOPLE_COLUMNS, "source_file", "arrived_at")


def latest_per_id(candidates: DataFrame) -> DataFrame:
    """For each non-null id, the candidate with the latest arrival.

    Ties on arrival keep the greatest (profession, last_name, first_name,
    date_of_birth) in binary string order, nulls lowest. ``max`` over a
    struct is a partial aggregate, so an id with a huge number of rows is
    reduced on the map side before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in _RECORD_ORDER])).alias("best")
    return (
        candidates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(best)
        .select("id", *[F.col(f"best.{c}").alias(c) for c in _RECORD_ORDER])
        .select(*PEOPLE_COLUMNS, "source_file", "arrived_at")
    )


def _bucket(id_col, buckets: int):
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def seed_people(store: LakeStore, current: DataFrame, buckets: int = ID_BUCKETS) -> dict:
    """Replace the stored latest-per-id table with the latest record per id of ``current``."""
    latest = latest_per_id(current).withColumn("bucket", _bucket(F.col("id"), buckets))
    return store.write(latest, *PEOPLE_TABLE, partition_by=["bucket"])


def upsert_people(store: LakeStore, updates: DataFrame, buckets: int = ID_BUCKETS) -> dict:
    """Merge candidate people rows (with arrived_at) into the stored latest-per-id table.

    Changed ids are updated and new ids inserted; only id buckets touched by
    the updates are rewritten. Rerunning with the same updates changes nothing.
    More buckets make a small batch of updates touch less of the table; the
    count must stay the same for the life of the table.
    """
    updates = updates.where(F.col("id").isNotNull()).withColumn("bucket", _bucket(F.col("id"), buckets))
    current = store.try_read(*PEOPLE_TABLE)
    if current is None:
        merged = latest_per_id(updates.drop("bucket"))
    else:
        touched = updates.select("bucket").distinct()
        affected = current.join(touched, "bucket", "left_semi").drop("bucket")
        merged = latest_per_id(affected.unionByName(updates.drop("bucket")))
        # Buckets whose records all stay as they are keep their files.
        changed = merged.exceptAll(affected.select(merged.columns)).select(_bucket(F.col("id"), buckets).alias("_changed")).distinct()
        merged = merged.join(changed, _bucket(F.col("id"), buckets) == F.col("_changed"), "left_semi")
    staged = merged.withColumn("bucket", _bucket(F.col("id"), buckets)).checkpoint(eager=True)
    written = staged.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    if not written:
        return {"ids_written": 0}
    (
        staged.write.format(store.fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .save(store.path(*PEOPLE_TABLE))
    )
    return {"ids_written": written}


def silver_people_latest(store: LakeStore) -> DataFrame:
    """The stored latest record per id under the silver people cleaning rules."""
    latest = store.read(*PEOPLE_TABLE).select(*PEOPLE_COLUMNS, "source_file")
    return clean_people(latest)


def landed_people(landing_files: DataFrame) -> DataFrame:
    """Data rows of the landed people CSV batches."""
    return people_csv.people_rows(people_csv.parse_people_files(select_landing(landing_files, "people")))
