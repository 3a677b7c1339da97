"""Rankings and the top-k answers.

A top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so no full sort or single-partition shuffle of
the input happens. Ties are broken on the keys so answers are deterministic,
and the order is always recomputed when reading a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelake.operators.gold import owner_fees
from citelake.operators.silver import SILVER_SQL


def ranked_top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with a 1-based ``rank``; ties get different ranks."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def officer_order() -> list[Column]:
    """Most tickets first, then officer_id and full_name in binary string order."""
    return [F.col("tickets_issued").desc(), F.col("officer_id").asc(), F.col("full_name").asc()]


def month_order() -> list[Column]:
    """Most tickets first, then the month label, the null month last."""
    return [F.col("ticket_count").desc(), F.col("ticket_month_str").asc_nulls_last()]


def spender_order() -> list[Column]:
    """Highest total first, then person_id and full_name in binary string order."""
    return [F.col("total_fees_paid").desc(), F.col("person_id").asc(), F.col("full_name").asc()]


def top_officers(officer_counts: DataFrame, k: int = 5) -> DataFrame:
    """The k officers with the most tickets: rank, officer_id, full_name, tickets_issued."""
    return ranked_top_k(officer_counts, officer_order(), k).select("rank", "officer_id", "full_name", "tickets_issued")


def top_months(monthly: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest months, the null month last among ties."""
    return ranked_top_k(monthly, month_order(), k).select("rank", "ticket_year", "ticket_month_str", "ticket_count")


def top_spenders_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k owners with the highest total fees."""
    return ranked_top_k(totals, spender_order(), k).select("rank", "person_id", "full_name", "total_fees_paid")


def top_spenders(
    silver_tickets: DataFrame,
    silver_automobiles: DataFrame,
    silver_people: DataFrame,
    k: int = 10,
    trim_ticket_plates: bool = False,
) -> DataFrame:
    """The k vehicle owners charged the most in ticket fees ('paid' means charged to the owner)."""
    totals = owner_fees(silver_tickets, silver_automobiles, silver_people, trim_ticket_plates)
    return top_spenders_from_totals(totals, k)


def top_spenders_by_year(
    silver_tickets: DataFrame,
    silver_automobiles: DataFrame,
    silver_people: DataFrame,
    k: int = 10,
) -> DataFrame:
    """The k owners charged the most within each ticket year.

    The per-year window is filtered on ``row_number() <= k``; Spark turns that
    into a partial window-group limit before the shuffle, so each year's
    final window sees at most k rows per input partition.
    """
    vehicles = silver_automobiles.select("license_plate", "person_id")
    people = silver_people.select(F.col("id").alias("person_id"), "full_name")
    # Tickets without a year are dropped after the plate aggregation, so the
    # filter does not make the scan parse each time twice.
    per_plate_year = (
        silver_tickets.groupBy("license_plate", "ticket_year")
        .agg(F.sum("ticket_fee").alias("fees"))
        .where(F.col("ticket_year").isNotNull())
    )
    totals = (
        per_plate_year.join(vehicles, "license_plate", "inner")
        .join(people, "person_id", "inner")
        .groupBy("ticket_year", "person_id", "full_name")
        .agg(F.sum("fees").alias("total_fees_paid"))
    )
    w = Window.partitionBy("ticket_year").orderBy(*spender_order())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("ticket_year", "rank", "person_id", "full_name", "total_fees_paid")
    )


def officer_leaderboard(officer_counts: DataFrame) -> DataFrame:
    """Every officer with a competition rank (ties share it) and share of all tickets.

    The rank is 1 plus the number of officers with strictly more tickets. It
    is computed from the histogram of ticket counts, whose size is bounded by
    the number of distinct counts rather than the number of officers, so no
    global window over all officers is needed.
    """
    hist = officer_counts.groupBy("tickets_issued").agg(F.count(F.lit(1)).alias("officers"))
    above = Window.orderBy(F.col("tickets_issued").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "tickets_issued",
        (F.coalesce(F.sum("officers").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    total = officer_counts.select(F.sum("tickets_issued")).scalar()
    return officer_counts.join(ranks, "tickets_issued", "inner").select(
        "rank", "officer_id", "full_name", "tickets_issued",
        (F.col("tickets_issued") / total).cast("double").alias("share"),
    )


def spender_line(rank: Column, full_name: Column, total: Column) -> Column:
    """Report line: '#', rank right-aligned to width 2, the name padded to 25 code points, '$' and dollars."""
    padded = F.when(F.char_length(full_name) >= 25, full_name).otherwise(F.rpad(full_name, 25, " "))
    return F.concat(F.format_string("#%2d", rank), F.lit("  "), padded, F.lit("  $"), total.cast("string"))


def spender_report(spenders: DataFrame) -> DataFrame:
    """Ranked top-spender rows with their formatted report line."""
    return spenders.select(
        "rank", "person_id", "full_name", "total_fees_paid",
        spender_line(F.col("rank"), F.col("full_name"), F.col("total_fees_paid")).alias("line"),
    )


# DuckDB statements of the rankings over the raw tables.
_OWNER_TOTALS_SQL = """
owner_totals AS (
  SELECT a.person_id, p.full_name, CAST(sum(t.ticket_fee) AS BIGINT) AS total_fees_paid
  FROM silver_tickets t
  JOIN silver_automobiles a ON {plate} = a.license_plate
  JOIN silver_people p ON a.person_id = p.id
  GROUP BY a.person_id, p.full_name
)
"""
TOP_SPENDERS_SQL = SILVER_SQL + "," + _OWNER_TOTALS_SQL.format(plate="t.license_plate") + """
SELECT CAST(row_number() OVER (ORDER BY total_fees_paid DESC, person_id, full_name) AS INTEGER) AS rank,
       person_id, full_name, total_fees_paid
FROM owner_totals ORDER BY total_fees_paid DESC, person_id, full_name LIMIT 10
"""
TOP_SPENDERS_TRIMMED_PLATES_SQL = SILVER_SQL + "," + _OWNER_TOTALS_SQL.format(plate="trim(t.license_plate, ' ')") + """
SELECT CAST(row_number() OVER (ORDER BY total_fees_paid DESC, person_id, full_name) AS INTEGER) AS rank,
       person_id, full_name, total_fees_paid
FROM owner_totals ORDER BY total_fees_paid DESC, person_id, full_name LIMIT 10
"""
TOP_SPENDERS_BY_YEAR_SQL = SILVER_SQL + """,
yearly AS (
  SELECT t.ticket_year, a.person_id, p.full_name, CAST(sum(t.ticket_fee) AS BIGINT) AS total_fees_paid
  FROM silver_tickets t
  JOIN silver_automobiles a ON t.license_plate = a.license_plate
  JOIN silver_people p ON a.person_id = p.id
  WHERE t.ticket_year IS NOT NULL
  GROUP BY t.ticket_year, a.person_id, p.full_name
)
SELECT ticket_year, rank, person_id, full_name, total_fees_paid FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticket_year
                                     ORDER BY total_fees_paid DESC, person_id, full_name) AS INTEGER) AS rank
  FROM yearly) WHERE rank <= 10
"""
_OFFICER_COUNTS_SQL = """,
officer_counts AS (
  SELECT t.officer_id, p.full_name, count(*) AS tickets_issued
  FROM silver_tickets t JOIN silver_people p ON t.officer_id = p.id AND p.is_officer
  GROUP BY t.officer_id, p.full_name
)
"""
TOP_OFFICER_SQL = SILVER_SQL + _OFFICER_COUNTS_SQL + """
SELECT 1 AS rank, officer_id, full_name, tickets_issued
FROM officer_counts ORDER BY tickets_issued DESC, officer_id, full_name LIMIT 1
"""
TOP_OFFICERS_SQL = SILVER_SQL + _OFFICER_COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY tickets_issued DESC, officer_id, full_name) AS INTEGER) AS rank,
       officer_id, full_name, tickets_issued
FROM officer_counts ORDER BY tickets_issued DESC, officer_id, full_name LIMIT 5
"""
OFFICER_LEADERBOARD_SQL = SILVER_SQL + _OFFICER_COUNTS_SQL + """
SELECT CAST(rank() OVER (ORDER BY tickets_issued DESC) AS INTEGER) AS rank, officer_id, full_name, tickets_issued,
       tickets_issued / sum(tickets_issued) OVER () AS share
FROM officer_counts
"""
_MONTHLY_SQL = """,
monthly AS (SELECT ticket_year, ticket_month_str, count(*) AS ticket_count FROM silver_tickets GROUP BY ALL)
"""
TOP_MONTHS_SQL = SILVER_SQL + _MONTHLY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, ticket_month_str ASC NULLS LAST) AS INTEGER) AS rank,
       ticket_year, ticket_month_str, ticket_count
FROM monthly ORDER BY ticket_count DESC, ticket_month_str ASC NULLS LAST LIMIT 3
"""
MONTHS_RANKED_SQL = TOP_MONTHS_SQL.replace("LIMIT 3", "LIMIT 20")
