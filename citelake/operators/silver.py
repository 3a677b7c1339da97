"""Silver cleaning: type, normalise and price the raw tables.

Each cleaner is one filter under one projection, so it runs as a single
pipelined stage with the null-key filter pushed into the Parquet scan. Bad
values become null rather than failing the job; rows are only dropped when a
join key is missing, and repeated rows all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelake.functions import (
    fee_expr,
    parse_birth_date,
    parse_flag,
    parse_model_year,
    parse_ticket_time,
    trim_spaces,
)

OFFICER_PROFESSION = "POLICE OFFICER"

SILVER_PEOPLE_COLUMNS = (
    "id", "first_name", "last_name", "profession", "date_of_birth", "source_file", "full_name", "is_officer",
)
SILVER_AUTOMOBILE_COLUMNS = ("person_id", "license_plate", "vin", "color", "year", "source_file")
SILVER_TICKET_COLUMNS = (
    "license_plate", "officer_id", "ticket_time", "school_zone_ind", "work_zone_ind", "source_file",
    "ticket_year", "ticket_month_str", "ticket_fee",
)

# Required join keys per raw table, in reporting order.
REQUIRED_KEYS = {
    "people": ("id",),
    "automobiles": ("license_plate", "person_id"),
    "speeding_tickets": ("license_plate", "officer_id"),
}


def normalize_profession(profession):
    """Profession trimmed of spaces and upper-cased."""
    return F.upper(trim_spaces(profession))


def is_officer_expr(normalized_profession, officer_profession: str = OFFICER_PROFESSION):
    """True when the normalised profession is exactly the officer profession; null stays null."""
    return normalized_profession == F.lit(officer_profession)


ON_ERROR_MODES = ("null", "fail")


def _checked(parsed: Column, raw: Column, what: str, on_error: str) -> Column:
    """The parsed value; under on_error='fail' a non-null text that does not parse raises instead."""
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    if on_error == "null":
        return parsed
    bad = raw.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"unparseable {what}: '"), raw, F.lit("'"))
    return F.when(bad, F.raise_error(message).cast(parsed_type(what))).otherwise(parsed)


def parsed_type(what: str) -> str:
    return {"date_of_birth": "date", "year": "int", "ticket_time": "timestamp"}.get(what, "boolean")


def clean_people(
    people: DataFrame, officer_profession: str = OFFICER_PROFESSION, on_error: str = "null"
) -> DataFrame:
    """Silver people: require an id, trim names, parse birth date, add full_name and is_officer.

    ``on_error='fail'`` raises on a birth date that does not parse instead of nulling it.
    The trimmed columns are computed once and the derived ones read them, so no
    expression is evaluated twice per row.
    """
    born = _checked(parse_birth_date(F.col("date_of_birth")), F.col("date_of_birth"), "date_of_birth", on_error)
    typed = people.where(F.col("id").isNotNull()).select(
        F.col("id"),
        trim_spaces(F.col("first_name")).alias("first_name"),
        trim_spaces(F.col("last_name")).alias("last_name"),
        normalize_profession(F.col("profession")).alias("profession"),
        born.alias("date_of_birth"),
        F.col("source_file"),
    )
    return typed.select(
        "*",
        F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("full_name"),
        is_officer_expr(F.col("profession"), officer_profession).alias("is_officer"),
    )


def clean_automobiles(automobiles: DataFrame, on_error: str = "null") -> DataFrame:
    """Silver vehicles: require plate and owner, trim the plate, type the model year.

    ``on_error='fail'`` raises on a model year that does not parse instead of nulling it.
    """
    year = _checked(parse_model_year(F.col("year")), F.col("year"), "year", on_error)
    return automobiles.where(F.col("license_plate").isNotNull() & F.col("person_id").isNotNull()).select(
        F.col("person_id"),
        trim_spaces(F.col("license_plate")).alias("license_plate"),
        F.col("vin"),
        F.col("color"),
        year.alias("year"),
        F.col("source_file"),
    )


def clean_tickets(tickets: DataFrame, fee=fee_expr, on_error: str = "null") -> DataFrame:
    """Silver tickets: require plate and officer, parse time and flags, add year, month and fee.

    Plates and officer ids are kept exactly as delivered (not trimmed), so a
    padded ticket plate does not match a vehicle. A ticket whose time does not
    parse stays, in the null month; ``on_error='fail'`` raises on it, and on
    an unknown flag spelling, instead. Parsing happens in a first projection
    and year, month and fee read its results, so each value is parsed once.
    """
    ts = _checked(parse_ticket_time(F.col("ticket_time")), F.col("ticket_time"), "ticket_time", on_error)
    school = _checked(parse_flag(F.col("school_zone_ind")), F.col("school_zone_ind"), "school_zone_ind", on_error)
    work = _checked(parse_flag(F.col("work_zone_ind")), F.col("work_zone_ind"), "work_zone_ind", on_error)
    typed = tickets.where(F.col("license_plate").isNotNull() & F.col("officer_id").isNotNull()).select(
        F.col("license_plate"),
        F.col("officer_id"),
        ts.alias("ticket_time"),
        school.alias("school_zone_ind"),
        work.alias("work_zone_ind"),
        F.col("source_file"),
    )
    return typed.select(
        "*",
        F.year("ticket_time").alias("ticket_year"),
        F.date_format("ticket_time", "yyyy-MM").alias("ticket_month_str"),
        fee(F.col("school_zone_ind"), F.col("work_zone_ind")).alias("ticket_fee"),
    )


def officers(silver_people: DataFrame) -> DataFrame:
    """Silver people rows recognised as police officers."""
    return silver_people.where(F.col("is_officer"))


def officer_roster(silver_people: DataFrame) -> DataFrame:
    """Id and full name of every officer row; repeated rows stay repeated."""
    return officers(silver_people).select("id", "full_name")


def ticket_years(silver_tickets: DataFrame) -> DataFrame:
    """Distinct ticket years present, with null when some time did not parse."""
    return silver_tickets.select("ticket_year").distinct()


def fee_schedule(silver_tickets: DataFrame) -> DataFrame:
    """Fee and ticket count for every combination of zone flags in the data."""
    return silver_tickets.groupBy("school_zone_ind", "work_zone_ind").agg(
        fee_expr(F.col("school_zone_ind"), F.col("work_zone_ind")).alias("ticket_fee"),
        F.count(F.lit(1)).alias("tickets"),
    ).select("school_zone_ind", "work_zone_ind", F.col("ticket_fee").cast("int"), "tickets")


def _reason(keys: tuple[str, ...]):
    return F.concat_ws("+", *[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])


def silver_rejects(people: DataFrame, automobiles: DataFrame, tickets: DataFrame) -> DataFrame:
    """Raw rows that silver cleaning drops, counted per table and combination of missing keys."""
    parts = []
    for name, df in (("people", people), ("automobiles", automobiles), ("speeding_tickets", tickets)):
        keys = REQUIRED_KEYS[name]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        parts.append(
            df.where(any_null)
            .groupBy(_reason(keys).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "reason", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profession_normalization_audit(people: DataFrame) -> DataFrame:
    """Each raw profession spelling with its normalised form, officer flag and row count."""
    return (
        people.where(F.col("id").isNotNull())
        .groupBy("profession")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "profession",
            normalize_profession(F.col("profession")).alias("normalized"),
            is_officer_expr(normalize_profession(F.col("profession"))).alias("is_officer"),
            "rows",
        )
    )


# DuckDB statement of the silver rules over the raw tables, as views named
# silver_people, silver_automobiles and silver_tickets; the reference SQL of
# the reports below starts with it.
SILVER_SQL = r"""
WITH silver_people AS (
  SELECT id,
         trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name,
         upper(trim(profession, ' ')) AS profession,
         CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth,
         source_file,
         concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS full_name,
         upper(trim(profession, ' ')) = 'POLICE OFFICER' AS is_officer
  FROM people
  WHERE id IS NOT NULL
),
silver_automobiles AS (
  SELECT person_id,
         trim(license_plate, ' ') AS license_plate,
         vin,
         color,
         CASE WHEN regexp_full_match(year, '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_replace(year, '\s', '', 'g') AS INTEGER) END AS year,
         source_file
  FROM automobiles
  WHERE license_plate IS NOT NULL AND person_id IS NOT NULL
),
typed_tickets AS (
  SELECT license_plate,
         officer_id,
         CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(ticket_time, '%Y-%m-%d %H:%M:%S') END AS ticket_time,
         CASE WHEN lower(regexp_replace(school_zone_ind, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
              WHEN lower(regexp_replace(school_zone_ind, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE
         END AS school_zone_ind,
         CASE WHEN lower(regexp_replace(work_zone_ind, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
              WHEN lower(regexp_replace(work_zone_ind, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE
         END AS work_zone_ind,
         source_file
  FROM speeding_tickets
  WHERE license_plate IS NOT NULL AND officer_id IS NOT NULL
),
silver_tickets AS (
  SELECT license_plate, officer_id, ticket_time, school_zone_ind, work_zone_ind, source_file,
         CAST(year(ticket_time) AS INTEGER) AS ticket_year,
         strftime(ticket_time, '%Y-%m') AS ticket_month_str,
         CASE WHEN coalesce(school_zone_ind, FALSE) AND coalesce(work_zone_ind, FALSE) THEN 120
              WHEN coalesce(school_zone_ind, FALSE) OR coalesce(work_zone_ind, FALSE) THEN 60
              ELSE 30 END AS ticket_fee
  FROM typed_tickets
)
"""

CLEAN_SILVER_PEOPLE_SQL = SILVER_SQL + "SELECT * FROM silver_people"
CLEAN_SILVER_AUTOMOBILES_SQL = SILVER_SQL + "SELECT * FROM silver_automobiles"
CLEAN_SILVER_TICKETS_SQL = SILVER_SQL + "SELECT * FROM silver_tickets"
OFFICER_ROSTER_SQL = SILVER_SQL + "SELECT id, full_name FROM silver_people WHERE is_officer"
TICKET_YEARS_SQL = SILVER_SQL + "SELECT DISTINCT ticket_year FROM silver_tickets"
FEE_SCHEDULE_SQL = SILVER_SQL + """
SELECT school_zone_ind, work_zone_ind, min(ticket_fee) AS ticket_fee, count(*) AS tickets
FROM silver_tickets GROUP BY school_zone_ind, work_zone_ind
"""
SILVER_REJECTS_SQL = """
SELECT 'people' AS table_name, 'id' AS reason, count(*) AS rows FROM people WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'automobiles', concat_ws('+', CASE WHEN license_plate IS NULL THEN 'license_plate' END,
                                      CASE WHEN person_id IS NULL THEN 'person_id' END), count(*)
FROM automobiles WHERE license_plate IS NULL OR person_id IS NULL GROUP BY 2
UNION ALL
SELECT 'speeding_tickets', concat_ws('+', CASE WHEN license_plate IS NULL THEN 'license_plate' END,
                                           CASE WHEN officer_id IS NULL THEN 'officer_id' END), count(*)
FROM speeding_tickets WHERE license_plate IS NULL OR officer_id IS NULL GROUP BY 2
"""
PROFESSION_NORMALIZATION_AUDIT_SQL = """
SELECT profession, upper(trim(profession, ' ')) AS normalized,
       upper(trim(profession, ' ')) = 'POLICE OFFICER' AS is_officer, count(*) AS rows
FROM people WHERE id IS NOT NULL GROUP BY profession
"""
