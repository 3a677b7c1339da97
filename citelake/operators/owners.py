"""Owner- and vehicle-level views of the tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelake.operators.silver import SILVER_SQL

# Lower bound of each owner age band, youngest first; below the first is '<18'.
AGE_BANDS = ((18, "18-24"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-64"), (65, "65+"))


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from a birth date to a date; a 29 February birthday counts on 1 March."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    band = F.lit("<18")
    for lower, label in AGE_BANDS:
        band = F.when(age >= lower, F.lit(label)).otherwise(band)
    return F.when(age.isNull(), F.lit("unknown")).otherwise(band)


def tickets_by_owner_age(silver_tickets: DataFrame, silver_automobiles: DataFrame, silver_people: DataFrame) -> DataFrame:
    """Tickets and fees by the owner's age band on the ticket date, over every owner triple.

    Tickets are first summed per (plate, ticket date), the finest grain the
    age needs, so a hot plate reaches the joins as one row per day.
    """
    per_plate_day = silver_tickets.groupBy("license_plate", F.to_date("ticket_time").alias("ticket_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ticket_fee").alias("fees")
    )
    vehicles = silver_automobiles.select("license_plate", "person_id")
    people = silver_people.select(F.col("id").alias("person_id"), "date_of_birth")
    age = completed_years(F.col("date_of_birth"), F.col("ticket_date"))
    return (
        per_plate_day.join(vehicles, "license_plate", "inner")
        .join(people, "person_id", "inner")
        .groupBy(age_band(age).alias("age_band"))
        .agg(F.sum("n").alias("tickets"), F.sum("fees").cast("long").alias("total_fees"))
    )


def vehicle_year_ticket_rates(silver_tickets: DataFrame, silver_automobiles: DataFrame) -> DataFrame:
    """Per model year: distinct plates registered, ticket/vehicle pairs and tickets per vehicle."""
    per_plate = silver_tickets.groupBy("license_plate").agg(F.count(F.lit(1)).alias("n"))
    return (
        silver_automobiles.select("license_plate", "year")
        .join(per_plate, "license_plate", "left")
        .groupBy("year")
        .agg(
            F.countDistinct("license_plate").alias("vehicles"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tickets"),
        )
        .withColumn("tickets_per_vehicle", (F.col("tickets") / F.col("vehicles")).cast("double"))
    )


# DuckDB statements of the owner views over the raw tables.
VEHICLE_YEAR_TICKET_RATES_SQL = SILVER_SQL + """,
per_plate AS (SELECT license_plate, count(*) AS n FROM silver_tickets GROUP BY license_plate)
SELECT a.year, count(DISTINCT a.license_plate) AS vehicles, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS tickets,
       CAST(coalesce(sum(p.n), 0) AS DOUBLE) / count(DISTINCT a.license_plate) AS tickets_per_vehicle
FROM silver_automobiles a LEFT JOIN per_plate p ON a.license_plate = p.license_plate
GROUP BY a.year
"""
OWNER_REPEAT_INTERVALS_SQL = SILVER_SQL + """,
offences AS (
  SELECT DISTINCT license_plate, ticket_time FROM silver_tickets WHERE license_plate IS NOT NULL AND ticket_time IS NOT NULL
),
ordered AS (
  SELECT license_plate, ticket_time,
         lag(ticket_time) OVER (PARTITION BY license_plate ORDER BY ticket_time) AS previous_ticket_time
  FROM offences
)
SELECT license_plate, ticket_time, previous_ticket_time,
       date_diff('microsecond', previous_ticket_time, ticket_time) / 1e6 / 86400 AS days
FROM ordered WHERE previous_ticket_time IS NOT NULL
"""
TICKETS_BY_OWNER_AGE_SQL = SILVER_SQL + """,
aged AS (
  SELECT t.ticket_fee,
         year(t.ticket_time) - year(p.date_of_birth)
           - CASE WHEN month(t.ticket_time) < month(p.date_of_birth)
                    OR (month(t.ticket_time) = month(p.date_of_birth) AND day(t.ticket_time) < day(p.date_of_birth))
                  THEN 1 ELSE 0 END AS age
  FROM silver_tickets t
  JOIN silver_automobiles a ON t.license_plate = a.license_plate
  JOIN silver_people p ON a.person_id = p.id
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64'
            WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
            WHEN age >= 18 THEN '18-24' ELSE '<18' END AS age_band,
       count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM aged GROUP BY 1
"""


def repeat_intervals(silver_tickets: DataFrame) -> DataFrame:
    """Per offence that follows another of the same plate: both times and the days between.

    Tickets of a plate with one time are one offence, so repeated rows are merged, partly before the
    shuffle, and each plate's window sorts distinct times only.
    """
    offences = silver_tickets.where("license_plate is not null").groupBy("license_plate", "ticket_time").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("ticket_time").over(Window.partitionBy("license_plate").orderBy("ticket_time"))
    pairs = offences.where("ticket_time is not null").withColumn("previous_ticket_time", before)
    seconds = (F.unix_micros("ticket_time") - F.unix_micros("previous_ticket_time")) / 1e6
    return pairs.where("previous_ticket_time is not null").select(
        "license_plate", "ticket_time", "previous_ticket_time", (seconds / 86400).alias("days")
    )

