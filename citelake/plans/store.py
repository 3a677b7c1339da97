"""Storage of the layered tables, in versions that readers see whole.

Every write puts a table's new content into a folder of its own. A version of the store is a small file
that names the folder of every table; it appears only when all writes of a load have ended. So a reader
during a load sees all tables as they were before it, a load that stops midway changes nothing, and an
earlier version can be read or brought back. Folders of old versions stay on storage until its owner
removes them. Row counts are taken with an ``Observation`` during the write instead of a second job.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class TablePlace(NamedTuple):
    """Where a version keeps a table: a folder and its columns, and which of its rows and columns are the table's."""

    path: str
    schema: dict
    columns: list[str]
    rows: str = "true"


class LakeStore:
    """A root folder of bronze, silver and gold tables in one format; ``version`` pins all reads to one version."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.version = version
        self._written: dict[str, TablePlace] | None = None
        self._lock = threading.RLock()

    # Versions

    def _files(self, path: str):
        """A path of the root's file system, and the interface to it."""
        jvm = self.spark._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place, jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        folder, files = self._files(f"{self.root}/_versions")
        if not files.util().exists(folder):
            return []
        names = [status.getPath().getName() for status in files.util().listStatus(folder)]
        return sorted(int(name) for name in names if name.isdigit())

    def _tables(self, version: int | None = None) -> dict[str, TablePlace]:
        """The tables of a version, by default the pinned or newest one; none before the first write."""
        version = version or self.version or max(self.versions(), default=None)
        if version is None:
            return {}
        path, files = self._files(f"{self.root}/_versions/{version}")
        stream = files.open(path)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {name: TablePlace(*place) for name, place in json.loads(text).items()}

    def _publish(self, tables: dict[str, TablePlace]) -> int:
        """Add a version; the rename makes it appear whole, and fails if another writer took the number."""
        number = max(self.versions(), default=0) + 1
        draft, files = self._files(f"{self.root}/_versions/draft-{uuid.uuid4().hex}")
        hadoop = self.spark._jvm.org.apache.hadoop
        create = self.spark._jvm.java.util.EnumSet.of(hadoop.fs.CreateFlag.CREATE)
        options = self.spark._sc._gateway.new_array(getattr(hadoop.fs, "Options$CreateOpts"), 1)
        options[0] = hadoop.fs.Options.CreateOpts.createParent()
        stream = files.create(draft, create, options)
        stream.write(bytearray(json.dumps(tables), "utf-8"))
        stream.close()
        target, _ = self._files(f"{self.root}/_versions/{number}")
        files.rename(draft, target, self.spark._sc._gateway.new_array(getattr(hadoop.fs, "Options$Rename"), 0))
        return number

    @contextmanager
    def load(self) -> Iterator[None]:
        """Writes inside this block become visible together at its end, or not at all if it fails.

        The block itself reads what it has written. Inside another such block it is part of that one.
        """
        if self._written is not None:
            yield
            return
        self._written = {}
        try:
            yield
            if self._written:
                self._publish({**self._tables(), **self._written})
        finally:
            self._written = None

    def restore(self, version: int) -> int:
        """Bring back an earlier version as the newest one; returns its new number."""
        return self._publish(self._tables(version))

    def at(self, version: int) -> LakeStore:
        """The store as it was in one version, for reading."""
        return LakeStore(self.spark, self.root, self.fmt, version)

    # Tables

    def place(self, layer: str, table: str) -> TablePlace | None:
        """Where a table's current content is stored; None when it has never been written."""
        name = f"{layer}/{table}"
        return (self._written or {}).get(name) or self._tables().get(name)

    def path(self, layer: str, table: str) -> str:
        """The folder of a table's current content; tables that streams append to have a fixed one."""
        place = self.place(layer, table)
        return place.path if place else os.path.join(self.root, layer, table)

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
        metrics: dict | None = None,
        parts: dict[tuple[str, str], tuple[str, list[str]]] | None = None,
    ) -> dict:
        """Replace the table with ``df``; returns the observed metrics (at least ``rows``).

        ``parts`` makes further tables of the same write: by layer and name, a condition on its rows and the
        columns to keep.
        """
        obs = Observation(f"{layer}.{table}.{uuid.uuid4().hex}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [e.alias(k) for k, e in (metrics or {}).items()]
        path = f"{self.root}/tables/{layer}/{table}/{uuid.uuid4().hex}"
        writer = df.observe(obs, *exprs).write.format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        before = self.spark.conf.get(OPEN_FILES)
        try:
            if partition_by:  # a few open files instead of a sort of all rows, which spills
                self.spark.conf.set(OPEN_FILES, 16)
            writer.save(path)
        finally:
            if partition_by:
                self.spark.conf.set(OPEN_FILES, before)
        schema = df.schema.jsonValue()
        places = {f"{layer}/{table}": TablePlace(path, schema, df.columns)}
        for (part_layer, part), (rows, columns) in (parts or {}).items():
            places[f"{part_layer}/{part}"] = TablePlace(path, schema, columns, rows)
        with self._lock:
            if self._written is None:
                self._publish({**self._tables(), **places})
            else:
                self._written.update(places)
        return dict(obs.get)

    def read(self, layer: str, table: str) -> DataFrame:
        place = self.place(layer, table)
        if place is None:
            return self.spark.read.format(self.fmt).load(os.path.join(self.root, layer, table))
        reader = self.spark.read.format(self.fmt)
        if self.fmt != "delta":
            reader = reader.schema(StructType.fromJson(place.schema))
        return reader.load(place.path).where(place.rows).select(*place.columns)

    def try_read(self, layer: str, table: str) -> DataFrame | None:
        """The table, or None when it has never been written."""
        try:
            return self.read(layer, table)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
