"""Bounded-memory estimates and sampling over the silver tickets.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna ``percentile_approx`` and heavy hitters its
frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_plates_by_month(silver_tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plates per month (relative standard deviation ``rsd``)."""
    # Null plates are ignored by the estimator; the null month is dropped after aggregating.
    return (
        silver_tickets.groupBy("ticket_month_str")
        .agg(F.approx_count_distinct("license_plate", rsd).cast("long").alias("distinct_plates_est"))
        .where(F.col("ticket_month_str").isNotNull())
    )


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows, with estimated counts: column, est_tickets.

    A frequent-items sketch of about ``tracked`` counters takes one pass. It never counts too low, and at most
    3.5 / ``tracked`` of all rows too high. Null values are not reported.
    """
    most = int(2 / support)
    sketch = F.expr(f"approx_top_k(`{column}`, {most}, {tracked}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("count") >= support * F.col("n")).select(F.col("item").alias(column), F.col("count").alias("est_tickets"))


def tickets_per_plate_quantiles(
    silver_tickets: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of tickets per plate, plus the exact maximum as q = 1.0."""
    per_plate = (
        silver_tickets.where(F.col("license_plate").isNotNull())
        .groupBy("license_plate")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = per_plate.agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("qs"), F.max("n").alias("mx")
    )
    entries = [F.struct(F.lit(q).alias("q"), F.col("qs")[i].alias("v")) for i, q in enumerate(quantiles)]
    entries.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("v")))
    return stats.select(F.inline(F.array(*entries))).select(
        F.col("q").cast("double"), F.col("v").cast("long").alias("tickets_per_plate")
    )


def sampled_rows(stored: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample of a table read from files: each row is drawn independently with probability ``fraction``.

    A row's draw depends on the seed, its file and its place there, so the sample is the same however the
    scan is partitioned, and equal rows are drawn apart.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return stored.where(F.shiftrightunsigned(place, 11) * F.lit(2.0**-53) < fraction)
