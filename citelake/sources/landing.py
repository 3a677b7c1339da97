"""The landing folder: which batch files each entity's loader reads.

Landed files are described either by a listing table (file_name, archive,
arrived_at, size_bytes) or by a table of raw bodies (file_name, body). On
storage the same selection is a top-level glob of the landing folder, which
is how ``read_landing_folder`` reads real files.
"""

from __future__ import annotations

import bz2
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.patterns import ENTITY_PATTERNS, entity_of, entity_regex
from citelake.sources import automobiles_xml, bodies, people_csv, tickets_json

# The archive expander runs in Python workers; ship it by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def select_batch_files(batch_files: DataFrame) -> DataFrame:
    """One row per (entity, selected file) of the listing, with arrival time and size."""
    return (
        batch_files.select(entity_of(F.col("file_name")).alias("entity"), "file_name", "arrived_at", "size_bytes")
        .where(F.col("entity").isNotNull())
    )


def select_landing(landing_files: DataFrame, entity: str) -> DataFrame:
    """Landing bodies selected by one entity's file pattern: file_name, body."""
    regex = entity_regex(ENTITY_PATTERNS[entity])
    return landing_files.where(F.col("file_name").rlike(regex)).select("file_name", "body")


def read_landing_folder(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Bodies of one entity's batch files in a landing folder on storage: file_name, body.

    The entity glob is applied to the top level only, so files in subfolders
    are not read; Spark's file listing already skips names starting with
    '.' or '_'. Each file is one row; the
    parsers cut large ones into pieces. A file that is not UTF-8 text has a null body, which no parser takes for a good file.
    """
    raw = _top_level_files(spark, folder, ENTITY_PATTERNS[entity])
    return raw.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def parse_landing_files(landing_files: DataFrame, on_error: str = "null") -> DataFrame:
    """The rows of all entities' batch files, from one pass over the bodies; files of no entity are left out.

    The columns are entity, those of ``bodies.ABOUT_FIELDS``, and the text columns of the three raw tables.
    """
    files = landing_files.select("file_name", "body", entity_of(F.col("file_name")).alias("entity"))
    readers = {**people_csv.READERS, **automobiles_xml.READERS, **tickets_json.READERS}
    return bodies.parse_bodies(files.where(F.col("entity").isNotNull()), readers, on_error)


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _top_level_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """binaryFile rows of the files directly in ``folder`` matching ``glob``; empty when none match."""
    try:
        return spark.read.format("binaryFile").load(folder.rstrip("/") + "/" + glob)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], BINARY_FILE_SCHEMA)


def file_census(batch_files: DataFrame) -> DataFrame:
    """Per entity: selected files, their bytes and first and last arrival."""
    return (
        select_batch_files(batch_files)
        .groupBy("entity")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("long").alias("total_bytes"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def archive_members(batch_files: DataFrame) -> DataFrame:
    """Per delivered zip archive: members, members per entity, other files, bytes and last arrival."""
    entity = F.col("entity")
    return (
        batch_files.where(F.col("archive").isNotNull())
        .withColumn("entity", entity_of(F.col("file_name")))
        .groupBy("archive")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(entity == "people").alias("people_files"),
            F.count_if(entity == "automobiles").alias("automobile_files"),
            F.count_if(entity == "speeding_tickets").alias("ticket_files"),
            F.count_if(entity.isNull()).alias("other_files"),
            F.sum("size_bytes").cast("long").alias("total_bytes"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


# DuckDB statements of the landing-folder listings; the patterns are the
# entity globs above written as regular expressions.
_ENTITY_CASE_SQL = r"""CASE
  WHEN regexp_full_match(file_name, '[^._/][^/]*_people_[^/]*\.csv') THEN 'people'
  WHEN regexp_full_match(file_name, '[^._/][^/]*_automobiles_[^/]*\.xml') THEN 'automobiles'
  WHEN regexp_full_match(file_name, '[^._/][^/]*_speeding_tickets_[^/]*\.json') THEN 'speeding_tickets'
END"""
SELECT_BATCH_FILES_SQL = f"""
SELECT entity, file_name, arrived_at, size_bytes FROM (
  SELECT {_ENTITY_CASE_SQL} AS entity, * FROM batch_files) WHERE entity IS NOT NULL
"""
FILE_CENSUS_SQL = f"""
SELECT entity, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM (SELECT {_ENTITY_CASE_SQL} AS entity, * FROM batch_files) WHERE entity IS NOT NULL GROUP BY entity
"""
ARCHIVE_MEMBERS_SQL = f"""
SELECT archive, count(*) AS members,
       count(*) FILTER (WHERE entity = 'people') AS people_files,
       count(*) FILTER (WHERE entity = 'automobiles') AS automobile_files,
       count(*) FILTER (WHERE entity = 'speeding_tickets') AS ticket_files,
       count(*) FILTER (WHERE entity IS NULL) AS other_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(arrived_at) AS last_arrival
FROM (SELECT {_ENTITY_CASE_SQL} AS entity, * FROM batch_files) WHERE archive IS NOT NULL GROUP BY archive
"""


ARCHIVE_FOLDER = "citation_data/"


def _archive_directory(folder: str):
    """One row per member of an archive, its bytes still packed, so that other tasks can unpack them."""
    patterns = [entity_regex(glob).replace("\\z", "\\Z") for glob in ENTITY_PATTERNS.values()]  # as Python writes them

    def members(archive: str, content: bytes) -> Iterator[tuple]:
        try:
            entries = zipfile.ZipFile(io.BytesIO(content)).infolist()
        except zipfile.BadZipFile:
            yield archive, None, None, "corrupt", None, None, None, None
            return
        for path, info in {i.filename: i for i in entries if not i.is_dir()}.items():
            name = path.removeprefix(folder)
            if not path.startswith(folder) or not any(re.match(p, name) for p in patterns):
                yield archive, path, None, "skipped", None, None, None, None
                continue
            # The member's own header repeats its name and extra fields, whose lengths stand at bytes 26 to 29.
            name_length, extra_length = struct.unpack_from("<HH", content[info.header_offset : info.header_offset + 30].ljust(30), 26)
            start = info.header_offset + 30 + name_length + extra_length
            method = -1 if info.flag_bits & 1 else info.compress_type  # encrypted members cannot be read
            yield archive, path, name, None, method, info.file_size, info.CRC, content[start : start + info.compress_size]

    def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["archive"], batch["content"]):
                for row in members(archive, content):
                    yield pd.DataFrame([row], columns=["archive", "member", "name", "problem", "method", "size", "crc", "packed"])

    return list_members


def _unpack_member(method: int, size: int, crc: int, packed: bytes) -> str:
    """The text of one packed member; raises if it is damaged."""
    if method == zipfile.ZIP_STORED:
        data = packed
    elif method == zipfile.ZIP_DEFLATED:
        data = zlib.decompress(packed, -15)
    elif method == zipfile.ZIP_BZIP2:
        data = bz2.decompress(packed)
    elif method == zipfile.ZIP_LZMA:
        # Four bytes of version and length, five of settings, then the stream; the plain format has the size between.
        data = lzma.decompress(packed[4:9] + struct.pack("<q", size) + packed[9:], lzma.FORMAT_ALONE)
    else:
        raise ValueError(f"compression method {method}")
    if len(data) != size or zlib.crc32(data) != crc:
        raise ValueError("the content is not what the archive's directory says")
    return data.decode("utf-8")


DAMAGE = (ValueError, OSError, EOFError, zlib.error, lzma.LZMAError)


def _unpack_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            body, problem = None, row.problem
            if problem is None:
                try:
                    body = _unpack_member(int(row.method), int(row.size), int(row.crc), row.packed)
                except DAMAGE:
                    problem = "corrupt"
            file_name = f"zip:{row.archive.replace('/', ':')}:{row.name}" if body is not None else None
            yield pd.DataFrame([(row.archive, row.member, file_name, body, problem)], columns=["archive", "member", "file_name", "body", "problem"])


def unpack_archives(archives: DataFrame, folder: str = ARCHIVE_FOLDER) -> DataFrame:
    """The members of zip archives given as (archive, content): archive, member, file_name, body, problem.

    Batch files lying directly in ``folder`` get a file_name, unique over all archives, and their text as
    body. Other members have the problem 'skipped', and members that cannot be unpacked to UTF-8 text
    'corrupt'. An archive that is no complete zip gives one corrupt row without a member. If a path occurs
    twice in an archive, its last copy counts. One task lists an archive's members; they are then dealt out,
    still packed, so that the members of a large archive are unpacked by many tasks.
    """
    listed = archives.select("archive", "content").mapInPandas(
        _archive_directory(folder),
        "archive string, member string, name string, problem string, method int, size bigint, crc bigint, packed binary",
    )
    return listed.repartition("archive", "member").mapInPandas(
        _unpack_members, "archive string, member string, file_name string, body string, problem string"
    )


def read_zip_archives(spark: SparkSession, folder: str, entity: str | None = None) -> DataFrame:
    """Batch files at the top level of the zip archives in a landing folder: archive, file_name, body.

    ``binaryFile`` reads archives of up to 2 GB. Damaged archives and members are left out;
    ``unpack_archives`` reports them. Member names are never used as output paths.
    """
    members = unpack_archives(zip_archives(spark, folder), "").where("problem is null")
    members = members.select("archive", F.col("member").alias("file_name"), "body")
    return members.where(F.col("file_name").rlike(entity_regex(ENTITY_PATTERNS[entity]))) if entity else members


def zip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The zip archives in a landing folder: archive, content."""
    return _top_level_files(spark, folder, "*.zip").select(F.regexp_extract("path", r"([^/]*)$", 1).alias("archive"), "content")


def read_landing(spark: SparkSession, folder: str, include_archives: bool = True) -> DataFrame:
    """Every entity batch file of a landing folder, loose or inside zip archives: file_name, body.

    This is the shape the loaders take, so ``refresh_bronze`` and
    ``refresh_all`` can run straight from a folder on storage.
    """
    parts = [read_landing_folder(spark, folder, entity) for entity in ENTITY_PATTERNS]
    if include_archives:
        parts.append(read_zip_archives(spark, folder).select("file_name", "body"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
