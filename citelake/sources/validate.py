"""Pre-load validation of landing files.

Every landing file gets an entity (or none) and a status, the first that
applies of: skipped (no entity), corrupt (XML or JSON not well-formed), empty
(no record its loader would read), malformed_rows (a CSV row with the wrong field count),
header_reordered (CSV header with the expected names in another order), ok.
One pass reads all bodies, and its rows are counted per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.functions.patterns import entity_of
from citelake.sources.bodies import CORRUPT, MALFORMED, RECORD
from citelake.sources.landing import parse_landing_files


def file_results(parsed: DataFrame) -> DataFrame:
    """Per parsed file: records read, malformed records, and whether it is corrupt or its header reordered."""
    return parsed.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(F.col("status") == RECORD).alias("records"),
        F.count_if(F.col("status") == MALFORMED).alias("malformed"),
        F.bool_or(F.col("status") == CORRUPT).alias("corrupt"),
        F.coalesce(F.bool_or("header_reordered"), F.lit(False)).alias("header_reordered"),
    )


def validate_landing_files(landing_files: DataFrame) -> DataFrame:
    """One row per landing file: file_name, entity, status and records its loader would read."""
    stats = file_results(parse_landing_files(landing_files))
    files = landing_files.select("file_name", entity_of(F.col("file_name")).alias("entity"))
    joined = files.join(stats, "file_name", "left")
    status = (
        F.when(F.col("entity").isNull(), F.lit("skipped"))
        .when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("records") == 0, F.lit("empty"))
        .when(F.col("malformed") > 0, F.lit("malformed_rows"))
        .when(F.col("header_reordered"), F.lit("header_reordered"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name",
        "entity",
        status.alias("status"),
        F.when(F.col("entity").isNull() | F.col("corrupt"), F.lit(0)).otherwise(F.col("records")).cast("long").alias(
            "records"
        ),
    )
