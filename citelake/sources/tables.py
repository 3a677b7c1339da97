"""Readers for the stored raw tables.

Each raw table is a Parquet dataset named after its entity inside one folder.
Bronze keeps every value as text, so the readers only project the declared
columns; Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PEOPLE_COLUMNS = ("id", "first_name", "last_name", "profession", "date_of_birth")
AUTOMOBILE_COLUMNS = ("person_id", "license_plate", "vin", "color", "year")
TICKET_COLUMNS = ("license_plate", "officer_id", "ticket_time", "school_zone_ind", "work_zone_ind")


def _text_schema(columns: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "source_file")])


BRONZE_SCHEMAS = {
    "people": _text_schema(PEOPLE_COLUMNS),
    "automobiles": _text_schema(AUTOMOBILE_COLUMNS),
    "speeding_tickets": _text_schema(TICKET_COLUMNS),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any table of the folder by name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_bronze(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """A raw entity table with its declared text columns, in declared order."""
    schema = BRONZE_SCHEMAS[entity]
    return spark.read.parquet(table_path(base_dir, entity)).select(*schema.fieldNames())


def read_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_bronze(spark, base_dir, "people")


def read_automobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_bronze(spark, base_dir, "automobiles")


def read_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_bronze(spark, base_dir, "speeding_tickets")


def read_batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing of the landing folder: file_name, archive, arrived_at, size_bytes."""
    return read_table(spark, base_dir, "batch_files").select("file_name", "archive", "arrived_at", "size_bytes")


def read_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bodies of landed files: file_name, body."""
    return read_table(spark, base_dir, "landing_files").select("file_name", "body")
