"""Intermediate tables of multi-step jobs.

A job whose steps each need a shuffle writes what one step hands to the next as Parquet under the
shared work folder and reads it back. That cuts the lineage (a lost executor costs one step, not the
job), gives the optimizer real sizes, and lets Spark drop the step's shuffle files when it ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citelake.session import work_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A fresh folder of intermediate tables for one run of one job.

    Each ``save`` writes a new table. ``drop`` deletes a table that this object wrote; tables that a
    returned DataFrame still reads must be left in place.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_root(spark, "scratch", f"{job}-{uuid.uuid4().hex}")
        self.tables: list[tuple[DataFrame, str]] = []
        self.written = 0

    def save(self, df: DataFrame, name: str, read_together: int | None = None) -> DataFrame:
        """Write ``df`` and return the stored table.

        Spark reads thousands of rows of a Parquet row group at once. Where rows hold megabytes,
        ``read_together`` limits the rows of a group, so that a task's memory does not follow its share of the input.
        """
        self.written += 1
        path = f"{self.root}/{self.written}-{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            writer = df.write.option("compression", "zstd")
            if read_together:
                writer = writer.option("parquet.block.row.count.limit", read_together)
            writer.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((stored, path))
        return stored

    def save_observed(self, df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
        """Write ``df``; return the stored table and the metrics, aggregated during the write."""
        seen = Observation(f"{name}-{uuid.uuid4().hex}")
        stored = self.save(df.observe(seen, *[c.alias(k) for k, c in metrics.items()]), name)
        return stored, dict(seen.get)

    def drop(self, stored: DataFrame) -> None:
        """Delete a table written by this object that nothing reads any more."""
        [entry] = [t for t in self.tables if t[0] is stored]
        self.tables.remove(entry)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(entry[1])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
