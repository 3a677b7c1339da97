"""Data-quality and enforcement reports over the raw and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.functions import trim_spaces
from citelake.operators.gold import plate_totals
from citelake.operators.silver import SILVER_SQL, officers
from citelake.sources.tables import PEOPLE_COLUMNS, TICKET_COLUMNS

_PERSON_RECORD = [c for c in PEOPLE_COLUMNS if c != "id"]


def duplicate_people_ids(people: DataFrame) -> DataFrame:
    """Ids with two or more raw rows: rows, distinct records, files and whether records conflict."""
    return (
        people.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*_PERSON_RECORD)).alias("records"),
            F.countDistinct("source_file").alias("files"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("records") > 1)
    )


def duplicate_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Raw ticket records delivered more than once (null equal to null), with copies and files."""
    return (
        tickets.groupBy(*TICKET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def repeat_offender_plates(silver_tickets: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Plates (exact text) with at least min_tickets tickets, their fees and first and last time."""
    return plate_totals(silver_tickets).where(F.col("tickets") >= min_tickets).select(
        "license_plate", "tickets", F.col("total_fees").cast("long"), "first_ticket", "last_ticket"
    )


def unmatched_ticket_plates(silver_tickets: DataFrame, silver_automobiles: DataFrame) -> DataFrame:
    """Ticket plates matching no vehicle exactly, and whether trimming them would match one."""
    plates = silver_tickets.groupBy("license_plate").agg(F.count(F.lit(1)).alias("tickets"))
    vehicle_plates = silver_automobiles.select("license_plate").distinct()
    unmatched = plates.join(vehicle_plates, "license_plate", "left_anti")
    trimmed_hits = vehicle_plates.select(F.col("license_plate").alias("_trimmed"), F.lit(True).alias("_hit"))
    return unmatched.join(
        trimmed_hits, trim_spaces(unmatched["license_plate"]) == trimmed_hits["_trimmed"], "left"
    ).select("license_plate", "tickets", F.coalesce("_hit", F.lit(False)).alias("matches_after_trim"))


def shared_plates(silver_automobiles: DataFrame) -> DataFrame:
    """Plates registered to two or more distinct owners: owners, registrations and distinct VINs."""
    return (
        silver_automobiles.groupBy("license_plate")
        .agg(
            F.countDistinct("person_id").alias("owners"),
            F.count(F.lit(1)).alias("registrations"),
            F.countDistinct("vin").alias("vins"),
        )
        .where(F.col("owners") >= 2)
    )


def non_officer_issuers(silver_tickets: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Issuer ids that are not officers: 'not_an_officer' for known people, else 'unknown_person'."""
    issuers = silver_tickets.groupBy("officer_id").agg(F.count(F.lit(1)).alias("tickets"))
    officer_ids = officers(silver_people).select(F.col("id").alias("officer_id")).distinct()
    known = silver_people.select(F.col("id").alias("officer_id")).distinct().withColumn("_known", F.lit(True))
    return (
        issuers.join(officer_ids, "officer_id", "left_anti")
        .join(known, "officer_id", "left")
        .select(
            "officer_id",
            "tickets",
            F.when(F.col("_known"), F.lit("not_an_officer")).otherwise(F.lit("unknown_person")).alias("reason"),
        )
    )


def late_ticket_report(
    silver_tickets: DataFrame, batch_files: DataFrame, time_zone: str = "UTC", late_after_days: float = 30.0
) -> DataFrame:
    """Per ticket month: tickets, tickets whose file landed more than 30 days later, and the largest delay.

    Ticket times are wall-clock; they are read as UTC instants before being
    compared with the UTC arrival time of their file.
    """
    ticket_utc = F.to_utc_timestamp(F.col("ticket_time"), time_zone)
    delay = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(ticket_utc)) / F.lit(86_400_000_000.0)
    files = batch_files.select(F.col("file_name").alias("source_file"), "arrived_at")
    # Tickets without a time form the null month, dropped after aggregating
    # (a filter on the parsed time pushed into the scan would parse it twice).
    return (
        silver_tickets.select("source_file", "ticket_time", "ticket_month_str")
        .join(files, "source_file", "inner")
        .withColumn("delay_days", delay)
        .groupBy("ticket_month_str")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(F.col("delay_days") > late_after_days).alias("late_tickets"),
            F.max("delay_days").cast("double").alias("max_delay_days"),
        )
        .where(F.col("ticket_month_str").isNotNull())
    )


# DuckDB statements of the reports over the raw tables.
DUPLICATE_PEOPLE_IDS_SQL = """
SELECT id, count(*) AS rows,
       count(DISTINCT struct_pack(first_name, last_name, profession, date_of_birth)) AS records,
       count(DISTINCT source_file) AS files,
       count(DISTINCT struct_pack(first_name, last_name, profession, date_of_birth)) > 1 AS conflicting
FROM people WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
DUPLICATE_TICKET_ROWS_SQL = """
SELECT license_plate, officer_id, ticket_time, school_zone_ind, work_zone_ind,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM speeding_tickets GROUP BY ALL HAVING count(*) >= 2
"""
REPEAT_OFFENDER_PLATES_SQL = SILVER_SQL + """
SELECT license_plate, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees,
       min(ticket_time) AS first_ticket, max(ticket_time) AS last_ticket
FROM silver_tickets GROUP BY license_plate HAVING count(*) >= 5
"""
UNMATCHED_TICKET_PLATES_SQL = SILVER_SQL + """
SELECT t.license_plate, count(*) AS tickets,
       EXISTS (SELECT 1 FROM silver_automobiles a WHERE a.license_plate = trim(t.license_plate, ' ')) AS matches_after_trim
FROM silver_tickets t
WHERE NOT EXISTS (SELECT 1 FROM silver_automobiles a WHERE a.license_plate = t.license_plate)
GROUP BY t.license_plate
"""
SHARED_PLATES_SQL = SILVER_SQL + """
SELECT license_plate, count(DISTINCT person_id) AS owners, count(*) AS registrations, count(DISTINCT vin) AS vins
FROM silver_automobiles GROUP BY license_plate HAVING count(DISTINCT person_id) >= 2
"""
NON_OFFICER_ISSUERS_SQL = SILVER_SQL + """
SELECT t.officer_id, count(*) AS tickets,
       CASE WHEN EXISTS (SELECT 1 FROM silver_people p WHERE p.id = t.officer_id) THEN 'not_an_officer'
            ELSE 'unknown_person' END AS reason
FROM silver_tickets t
WHERE NOT EXISTS (SELECT 1 FROM silver_people p WHERE p.id = t.officer_id AND p.is_officer)
GROUP BY t.officer_id
"""
LATE_TICKET_REPORT_SQL = SILVER_SQL + """,
delays AS (
  SELECT t.ticket_month_str,
         (epoch_us(b.arrived_at) - epoch_us(t.ticket_time)) / 86400000000.0 AS delay_days
  FROM silver_tickets t JOIN batch_files b ON t.source_file = b.file_name
  WHERE t.ticket_time IS NOT NULL
)
SELECT ticket_month_str, count(*) AS tickets, count(*) FILTER (WHERE delay_days > 30) AS late_tickets,
       max(delay_days) AS max_delay_days
FROM delays GROUP BY ticket_month_str
"""
