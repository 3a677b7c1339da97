"""Gold marts: officer ticket counts, monthly counts and fees charged per owner.

Tickets are the big, skewed side (one officer issues about a tenth of them and
plates are skewed too), so every mart that ends in a per-entity total first
aggregates the tickets by their join key. The partial (map-side) aggregation
collapses a hot key to one row per partition before any shuffle, and the
join that follows sees each key once on the ticket side. Because a sum
distributes over join multiplicities, the totals equal those of joining every
ticket row first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.functions import trim_spaces
from citelake.operators.silver import SILVER_SQL, officers

# Owners of one plate, and people of one id, that are joined together; more are dealt out to several tasks.
PART_ROWS = 50


def officer_ticket_counts(silver_tickets: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Tickets issued per (officer_id, full_name), counting every ticket/officer-row pair.

    Tickets of non-officers and unknown ids are left out, as are officers
    without tickets; an officer row present twice doubles that officer's count.
    """
    return counts_by_officer(silver_tickets.groupBy("officer_id").agg(F.count(F.lit(1)).alias("n")), silver_people)


def counts_by_officer(per_issuer: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Ticket counts ``n`` per issuer, given to the officer rows of that id."""
    roster = officers(silver_people).select(F.col("id").alias("officer_id"), "full_name")
    return (
        per_issuer.join(roster, "officer_id", "inner")
        .groupBy("officer_id", "full_name")
        .agg(F.sum("n").alias("tickets_issued"))
    )


def officer_monthly_counts(silver_tickets: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Tickets per (officer_id, full_name, ticket_month_str); the null month is its own group."""
    per_issuer = silver_tickets.groupBy("officer_id", "ticket_month_str").agg(F.count(F.lit(1)).alias("n"))
    roster = officers(silver_people).select(F.col("id").alias("officer_id"), "full_name")
    return (
        per_issuer.join(roster, "officer_id", "inner")
        .groupBy("officer_id", "full_name", "ticket_month_str")
        .agg(F.sum("n").alias("tickets"))
    )


def monthly_ticket_counts(silver_tickets: DataFrame) -> DataFrame:
    """Tickets per (ticket_year, ticket_month_str), with a null month for unparsed times."""
    return silver_tickets.groupBy("ticket_year", "ticket_month_str").agg(F.count(F.lit(1)).alias("ticket_count"))


def ticket_owners(silver_tickets: DataFrame, silver_automobiles: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Every (ticket, vehicle, person) triple linked by plate and owner id.

    The ticket plate is matched untrimmed against the trimmed vehicle plate, a
    plate registered to two owners bills both, and repeated rows multiply.
    Vehicles meet their owners first, so that the many triples are made once,
    by the last join. A hot plate makes that join skewed; adaptive execution
    splits the skewed partitions of the ticket side.
    """
    tickets = silver_tickets.select("license_plate", "ticket_month_str", "ticket_fee")
    vehicles = silver_automobiles.select("license_plate", "person_id")
    people = silver_people.select(F.col("id").alias("person_id"), "full_name")
    owners = join_in_parts(vehicles, people, "person_id")
    return join_in_parts(tickets, owners, "license_plate").select(
        "license_plate", "person_id", "full_name", "ticket_month_str", "ticket_fee"
    )


def join_in_parts(left: DataFrame, right: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Inner join on ``key`` in which a key with many right rows is joined by several tasks.

    A few thousand rows on both sides (tickets and vehicles with an empty
    plate) make millions of pairs, which adaptive execution does not see as
    skew because the rows themselves are few. The right rows of such a key are
    dealt out by their content to parts of about ``part_rows``, and its left
    rows go to every part: at most one more left row for ``part_rows`` pairs.
    """
    counts = right.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    parts = F.broadcast(counts.where(F.col("parts") > 1))
    dealt = F.coalesce(F.pmod(F.xxhash64(*right.columns), "parts"), F.lit(0))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    return (
        left.join(parts, key, "left").withColumn("part", every)
        .join(right.join(parts, key, "left").withColumn("part", dealt).drop("parts"), [key, "part"])
        .drop("part", "parts")
    )


def plate_totals(silver_tickets: DataFrame, trim_ticket_plates: bool = False) -> DataFrame:
    """Per ticket plate: tickets, total fees and first and last ticket time."""
    plate = trim_spaces(F.col("license_plate")) if trim_ticket_plates else F.col("license_plate")
    return silver_tickets.groupBy(plate.alias("license_plate")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ticket_fee").alias("total_fees"),
        F.min("ticket_time").alias("first_ticket"),
        F.max("ticket_time").alias("last_ticket"),
    )


def owner_plate_totals(
    silver_tickets: DataFrame,
    silver_automobiles: DataFrame,
    silver_people: DataFrame,
    trim_ticket_plates: bool = False,
) -> DataFrame:
    """Plate totals attributed to each (vehicle row, person row) pair of the owner join."""
    return with_owners(plate_totals(silver_tickets, trim_ticket_plates), silver_automobiles, silver_people)


def with_owners(totals: DataFrame, silver_automobiles: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Rows per plate joined to every owner registered for it."""
    vehicles = silver_automobiles.select("license_plate", "person_id")
    people = silver_people.select(F.col("id").alias("person_id"), "full_name")
    return totals.join(vehicles, "license_plate", "inner").join(people, "person_id", "inner")


def owner_fees(
    silver_tickets: DataFrame,
    silver_automobiles: DataFrame,
    silver_people: DataFrame,
    trim_ticket_plates: bool = False,
) -> DataFrame:
    """Tickets and total fees charged per (person_id, full_name), over every owner triple."""
    return fees_by_owner(owner_plate_totals(silver_tickets, silver_automobiles, silver_people, trim_ticket_plates))


def fees_by_owner(owned_plates: DataFrame) -> DataFrame:
    """Totals of plates with their owners, summed per (person_id, full_name)."""
    return owned_plates.groupBy("person_id", "full_name").agg(
        F.sum("tickets").alias("tickets"), F.sum("total_fees").alias("total_fees_paid")
    )


def owner_ticket_summary(silver_tickets: DataFrame, silver_automobiles: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Per owner: tickets charged, total fees, distinct plates, first and last ticket time."""
    return (
        owner_plate_totals(silver_tickets, silver_automobiles, silver_people)
        .groupBy("person_id", "full_name")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("total_fees").alias("total_fees"),
            F.countDistinct("license_plate").alias("plates"),
            F.min("first_ticket").alias("first_ticket"),
            F.max("last_ticket").alias("last_ticket"),
        )
    )


# DuckDB statements of the gold marts over the raw tables.

OFFICER_TICKET_COUNTS_SQL = SILVER_SQL + """
SELECT t.officer_id, p.full_name, count(*) AS tickets_issued
FROM silver_tickets t JOIN silver_people p ON t.officer_id = p.id AND p.is_officer
GROUP BY t.officer_id, p.full_name
"""
OFFICER_MONTHLY_COUNTS_SQL = SILVER_SQL + """
SELECT t.officer_id, p.full_name, t.ticket_month_str, count(*) AS tickets
FROM silver_tickets t JOIN silver_people p ON t.officer_id = p.id AND p.is_officer
GROUP BY t.officer_id, p.full_name, t.ticket_month_str
"""
MONTHLY_TICKET_COUNTS_SQL = SILVER_SQL + """
SELECT ticket_year, ticket_month_str, count(*) AS ticket_count FROM silver_tickets GROUP BY ALL
"""
TICKET_OWNERS_SQL = SILVER_SQL + """
SELECT t.license_plate, a.person_id, p.full_name, t.ticket_month_str, t.ticket_fee
FROM silver_tickets t
JOIN silver_automobiles a ON t.license_plate = a.license_plate
JOIN silver_people p ON a.person_id = p.id
"""
OWNER_TICKET_SUMMARY_SQL = SILVER_SQL + """
SELECT a.person_id, p.full_name, count(*) AS tickets, CAST(sum(t.ticket_fee) AS BIGINT) AS total_fees,
       count(DISTINCT t.license_plate) AS plates, min(t.ticket_time) AS first_ticket, max(t.ticket_time) AS last_ticket
FROM silver_tickets t
JOIN silver_automobiles a ON t.license_plate = a.license_plate
JOIN silver_people p ON a.person_id = p.id
GROUP BY a.person_id, p.full_name
"""


def officer_zone_mix(silver_tickets: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Per officer: tickets, school-zone, work-zone and both-zone tickets, and the share in any zone.

    Tickets are counted per issuer before the roster join, like the officer counts.
    """
    school = F.coalesce(F.col("school_zone_ind"), F.lit(False))
    work = F.coalesce(F.col("work_zone_ind"), F.lit(False))
    per_issuer = silver_tickets.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(school).alias("s"),
        F.count_if(work).alias("w"),
        F.count_if(school & work).alias("b"),
    )
    roster = officers(silver_people).select(F.col("id").alias("officer_id"), "full_name")
    return (
        per_issuer.join(roster, "officer_id", "inner")
        .groupBy("officer_id", "full_name")
        .agg(
            F.sum("n").alias("tickets"),
            F.sum("s").alias("school_zone"),
            F.sum("w").alias("work_zone"),
            F.sum("b").alias("both_zones"),
        )
        .withColumn(
            "zone_share",
            ((F.col("school_zone") + F.col("work_zone") - F.col("both_zones")) / F.col("tickets")).cast("double"),
        )
    )


def active_officers_by_month(silver_tickets: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Per month: distinct officers who issued tickets, their tickets and tickets per active officer."""
    per_issuer = (
        silver_tickets.groupBy("ticket_month_str", "officer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("ticket_month_str").isNotNull())
    )
    officer_ids = officers(silver_people).select(F.col("id").alias("officer_id")).distinct()
    return (
        per_issuer.join(officer_ids, "officer_id", "left_semi")
        .groupBy("ticket_month_str")
        .agg(F.count(F.lit(1)).alias("active_officers"), F.sum("n").alias("tickets"))
        .withColumn("tickets_per_officer", (F.col("tickets") / F.col("active_officers")).cast("double"))
    )


def owner_fee_histogram(owner_totals: DataFrame, bucket_width: int = 100) -> DataFrame:
    """Owners per band of total fees charged ([0, width), [width, 2*width), ...), with the fees in each band."""
    band = (F.floor(F.col("total_fees_paid") / bucket_width) * bucket_width).cast("long")
    return owner_totals.groupBy(band.alias("fee_band_start")).agg(
        F.count(F.lit(1)).alias("owners"), F.sum("total_fees_paid").cast("long").alias("total_fees")
    ).withColumn("fee_band_end", F.col("fee_band_start") + bucket_width).select(
        "fee_band_start", "fee_band_end", "owners", "total_fees"
    )


OFFICER_ZONE_MIX_SQL = SILVER_SQL + """
SELECT t.officer_id, p.full_name, count(*) AS tickets,
       count(*) FILTER (WHERE t.school_zone_ind) AS school_zone,
       count(*) FILTER (WHERE t.work_zone_ind) AS work_zone,
       count(*) FILTER (WHERE t.school_zone_ind AND t.work_zone_ind) AS both_zones,
       count(*) FILTER (WHERE t.school_zone_ind OR t.work_zone_ind) / count(*) AS zone_share
FROM silver_tickets t JOIN silver_people p ON t.officer_id = p.id AND p.is_officer
GROUP BY t.officer_id, p.full_name
"""
ACTIVE_OFFICERS_BY_MONTH_SQL = SILVER_SQL + """
SELECT t.ticket_month_str, count(DISTINCT t.officer_id) AS active_officers, count(*) AS tickets,
       count(*) / count(DISTINCT t.officer_id) AS tickets_per_officer
FROM silver_tickets t
WHERE t.ticket_month_str IS NOT NULL
  AND EXISTS (SELECT 1 FROM silver_people p WHERE p.id = t.officer_id AND p.is_officer)
GROUP BY t.ticket_month_str
"""
OWNER_FEE_HISTOGRAM_SQL = SILVER_SQL + """,
owner_totals AS (
  SELECT a.person_id, p.full_name, sum(t.ticket_fee) AS total_fees_paid
  FROM silver_tickets t
  JOIN silver_automobiles a ON t.license_plate = a.license_plate
  JOIN silver_people p ON a.person_id = p.id
  GROUP BY a.person_id, p.full_name
)
SELECT CAST(floor(total_fees_paid / 100) * 100 AS BIGINT) AS fee_band_start,
       CAST(floor(total_fees_paid / 100) * 100 + 100 AS BIGINT) AS fee_band_end,
       count(*) AS owners, CAST(sum(total_fees_paid) AS BIGINT) AS total_fees
FROM owner_totals GROUP BY 1, 2
"""
