"""Views that depend on when each record's batch file arrived.

Records carry no date of their own delivery; the listing of the landing folder dates their files. Rows of
files that the listing lacks are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelake.operators.silver import SILVER_SQL, clean_tickets
from citelake.sources.tables import TICKET_COLUMNS

LONGEST_DELAY = 365
PERSON_COLUMNS = ("profession", "last_name", "first_name", "date_of_birth")


def with_arrival(rows: DataFrame, batch_files: DataFrame) -> DataFrame:
    """``rows`` plus arrived_at, the arrival time of their source file."""
    return rows.join(batch_files.select(F.col("file_name").alias("source_file"), "arrived_at"), "source_file")


def people_history(silver_people: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Every version of each person's record and the period in which it was the latest delivered.

    Of different records of one id that arrive at one time the greatest counts. A record sent again
    unchanged starts no version; one that comes back after a change does. The last version has no end.
    """
    record = F.struct(*PERSON_COLUMNS, "is_officer")
    dated = with_arrival(silver_people, batch_files).groupBy("id", "arrived_at").agg(F.max(record).alias("record"))
    by_id = Window.partitionBy("id").orderBy("arrived_at")
    changed = dated.withColumn("before", F.lag("record").over(by_id)).where(~F.col("record").eqNullSafe(F.col("before")))
    return changed.select(
        "id",
        *[f"record.{c}" for c in ("first_name", "last_name", "profession", "date_of_birth", "is_officer")],
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(by_id).alias("valid_to"),
    )


def ticket_bills(tickets: DataFrame, silver_automobiles: DataFrame, batch_files: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Each distinct raw ticket once, with the owner whose registration of the plate was in force.

    That is the latest registration delivered up to the ticket's time, or the first one if none was or the
    time is unknown. Registrations become periods that follow each other without gaps, so the join finds one
    owner at most; adaptive execution splits the tickets of a hot plate.
    """
    distinct = tickets.groupBy(*TICKET_COLUMNS).agg(F.min("source_file").alias("source_file"))
    registered = with_arrival(silver_automobiles, batch_files).groupBy("license_plate", "arrived_at").agg(F.max("person_id").alias("person_id"))
    by_plate = Window.partitionBy("license_plate").orderBy("arrived_at")
    periods = registered.select(
        F.col("license_plate").alias("plate"),
        "person_id",
        F.when(F.row_number().over(by_plate) > 1, F.col("arrived_at")).alias("since"),
        F.lead("arrived_at").over(by_plate).alias("until"),
    )
    bills = clean_tickets(distinct).withColumn("at", F.to_utc_timestamp("ticket_time", time_zone))
    begun = F.col("since").isNull() | F.coalesce(F.col("at") >= F.col("since"), F.lit(False))
    not_over = F.col("until").isNull() | F.coalesce(F.col("at") < F.col("until"), F.col("since").isNull())
    joined = bills.join(periods, (F.col("license_plate") == F.col("plate")) & begun & not_over, "left")
    return joined.select("license_plate", "officer_id", "ticket_time", F.col("ticket_fee").cast("int"), "person_id")


def watermark_loss(silver_tickets: DataFrame, batch_files: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Per watermark delay of 0 to 365 days: the tickets a stream fed in arrival order would drop as too late.

    A file meets the latest ticket time of all files that arrived before it, less the delay. Tickets dated
    after their own arrival are mistyped and left out. The running maximum is taken within arrival days and
    over the days' maxima, so that only a calendar-sized table is ordered as a whole.
    """
    at = F.to_utc_timestamp("ticket_time", time_zone)
    events = with_arrival(silver_tickets.select("source_file", at.alias("at")), batch_files).where(F.col("at") <= F.col("arrived_at"))
    arrivals = events.groupBy("arrived_at").agg(F.max("at").alias("latest")).withColumn("day", F.to_date("arrived_at"))
    earlier = (Window.unboundedPreceding, -1)
    days = arrivals.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*earlier)).alias("days_before"))
    same_day = F.max("latest").over(Window.partitionBy("day").orderBy("arrived_at").rowsBetween(*earlier))
    marks = arrivals.withColumn("same_day", same_day).join(days, "day")
    marks = marks.select("arrived_at", F.greatest("same_day", "days_before").alias("mark"))

    # A ticket this many days behind is dropped at every shorter delay.
    behind = F.ceil((F.unix_micros("mark") - F.unix_micros("at")) / F.lit(86_400_000_000))
    longest = F.greatest(F.least(F.coalesce(behind, F.lit(0)), F.lit(LONGEST_DELAY + 1)), F.lit(0)) - 1
    counts = events.join(marks, "arrived_at").groupBy(longest.cast("int").alias("delay_days")).agg(F.count(F.lit(1)).alias("n"))
    every = silver_tickets.sparkSession.range(LONGEST_DELAY + 1).select(F.col("id").cast("int").alias("delay_days"), F.lit(0).cast("long").alias("n"))
    table = counts.unionByName(every).groupBy("delay_days").agg(F.sum("n").alias("n"))
    dropped = F.sum("n").over(Window.orderBy(F.desc("delay_days")))
    table = table.select("delay_days", F.sum("n").over(Window.partitionBy()).alias("tickets"), dropped.alias("dropped_tickets"))
    return table.where("delay_days >= 0")


# DuckDB statements of the views over the raw tables.
PEOPLE_HISTORY_SQL = SILVER_SQL + """,
dated AS (
  SELECT p.*, f.arrived_at, {'a': p.profession, 'b': p.last_name, 'c': p.first_name, 'd': p.date_of_birth} AS record,
         row_number() OVER (PARTITION BY p.id, f.arrived_at ORDER BY p.profession DESC NULLS LAST, p.last_name DESC NULLS LAST,
                            p.first_name DESC NULLS LAST, p.date_of_birth DESC NULLS LAST) AS place
  FROM silver_people p JOIN batch_files f ON p.source_file = f.file_name
),
followed AS (
  SELECT *, lag(record) OVER (PARTITION BY id ORDER BY arrived_at) AS before FROM dated WHERE place = 1
)
SELECT id, first_name, last_name, profession, date_of_birth, is_officer, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at) AS valid_to
FROM followed WHERE before IS NULL OR record IS DISTINCT FROM before
"""
WATERMARK_LOSS_SQL = SILVER_SQL + """,
events AS (
  SELECT f.arrived_at, t.ticket_time FROM silver_tickets t JOIN batch_files f ON t.source_file = f.file_name
  WHERE t.ticket_time <= f.arrived_at
),
latest AS (SELECT arrived_at, max(ticket_time) AS latest FROM events GROUP BY arrived_at),
marks AS (
  SELECT arrived_at, max(latest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM latest
),
gaps AS (SELECT ticket_time, mark FROM events JOIN marks USING (arrived_at))
SELECT CAST(d AS INTEGER) AS delay_days, count(ticket_time) AS tickets,
       count(*) FILTER (WHERE ticket_time < mark - to_days(CAST(d AS INTEGER))) AS dropped_tickets
FROM range(366) delays(d) LEFT JOIN gaps ON true GROUP BY d
"""
