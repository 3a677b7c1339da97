"""Month-by-month and year-by-year trends of ticket volume.

All of these start from a ticket aggregate (partial aggregation, one row per
month or year), so the heavy work is a single scan and shuffle of a few
dozen groups. Windows and fits then run over those month or year rows only;
their size is bounded by the length of the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelake.operators.silver import SILVER_SQL

STUDY_FIRST_MONTH = "2020-01"
STUDY_LAST_MONTH = "2023-12"


def month_index(month_str: Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' label: year * 12 + month - 1."""
    return F.substring(month_str, 1, 4).cast("int") * 12 + F.substring(month_str, 6, 2).cast("int") - 1


def month_label(index: Column) -> Column:
    """'yyyy-MM' label of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"))


def calendar_months(spark, first_month: str, last_month: str) -> DataFrame:
    """One row per calendar month from first_month to last_month: ticket_month_str, month_index."""
    first = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    last = int(last_month[:4]) * 12 + int(last_month[5:7]) - 1
    return spark.range(first, last + 1, numPartitions=1).select(
        month_label(F.col("id")).alias("ticket_month_str"), F.col("id").cast("int").alias("month_index")
    )


def round_half_away(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly in integers."""
    factor = 10**scale
    a = F.abs(numerator).cast("long") * (2 * factor) + denominator.cast("long")
    b = denominator.cast("long") * 2
    q = (a - F.pmod(a, b)) / b
    return (F.signum(numerator) * q / F.lit(factor)).cast("double")


def yearly_totals(monthly: DataFrame) -> DataFrame:
    """Tickets per year from the monthly table, with a null year for the null month."""
    return monthly.groupBy("ticket_year").agg(F.sum("ticket_count").alias("total_tickets"))


def peak_month_by_year(monthly: DataFrame) -> DataFrame:
    """The busiest month of each year; the earliest month wins a tie."""
    w = Window.partitionBy("ticket_year").orderBy(F.col("ticket_count").desc(), F.col("ticket_month_str").asc())
    return (
        monthly.where(F.col("ticket_month_str").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("ticket_year", "ticket_month_str", "ticket_count")
    )


def year_over_year(yearly: DataFrame) -> DataFrame:
    """Change against the previous calendar year, absolute and in percent (2 decimals)."""
    # A window over the few years; the row before counts only if it is the year before.
    years = Window.orderBy("ticket_year")
    adjacent = F.lag("ticket_year").over(years) == F.col("ticket_year") - 1
    cur = yearly.where(F.col("ticket_year").isNotNull()).withColumn("_prev", F.when(adjacent, F.lag("total_tickets").over(years)))
    change = F.col("total_tickets") - F.col("_prev")
    return cur.select(
        "ticket_year",
        "total_tickets",
        change.alias("change"),
        F.when(F.col("_prev").isNotNull(), round_half_away(change * 100, F.col("_prev"))).alias("pct_change"),
    )


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Change against the immediately preceding calendar month, absolute and in percent."""
    cur = monthly.where(F.col("ticket_month_str").isNotNull()).select(
        "ticket_month_str", "ticket_count", month_index(F.col("ticket_month_str")).alias("_idx")
    )
    months = Window.orderBy("_idx")
    adjacent = F.lag("_idx").over(months) == F.col("_idx") - 1
    cur = cur.withColumn("prev_count", F.when(adjacent, F.lag("ticket_count").over(months)))
    change = F.col("ticket_count") - F.col("prev_count")
    return cur.select(
        "ticket_month_str",
        "ticket_count",
        "prev_count",
        change.alias("change"),
        F.when(F.col("prev_count").isNotNull(), round_half_away(change * 100, F.col("prev_count"))).alias(
            "pct_change"
        ),
    )


def _month_counts(silver_tickets: DataFrame) -> DataFrame:
    # The null month is dropped after aggregating: a filter on a derived
    # column pushed into the scan would parse every time twice.
    return (
        silver_tickets.groupBy("ticket_month_str")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .where(F.col("ticket_month_str").isNotNull())
    )


def monthly_counts_calendar(
    silver_tickets: DataFrame, first_month: str = STUDY_FIRST_MONTH, last_month: str = STUDY_LAST_MONTH
) -> DataFrame:
    """Ticket count of every calendar month in the period, zero when a month has none."""
    cal = calendar_months(silver_tickets.sparkSession, first_month, last_month)
    return (
        cal.join(_month_counts(silver_tickets), "ticket_month_str", "left")
        .select("ticket_month_str", F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"))
    )


def rolling_three_month_counts(
    silver_tickets: DataFrame, first_month: str = STUDY_FIRST_MONTH, last_month: str = STUDY_LAST_MONTH
) -> DataFrame:
    """Per month of the period: its count and the total of it and the two months before."""
    spark = silver_tickets.sparkSession
    first = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    lead_in = "%04d-%02d" % ((first - 2) // 12, (first - 2) % 12 + 1)
    cal = calendar_months(spark, lead_in, last_month)
    counts = cal.join(_month_counts(silver_tickets), "ticket_month_str", "left").select(
        "ticket_month_str", "month_index", F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count")
    )
    # The window spans the calendar rows only (period length plus two).
    w = Window.orderBy("month_index").rowsBetween(-2, 0)
    return (
        counts.withColumn("rolling_3m", F.sum("ticket_count").over(w))
        .where(F.col("month_index") >= first)
        .select("ticket_month_str", "ticket_count", "rolling_3m")
    )


def _year_month_grid(silver_tickets: DataFrame, first_year: int, last_year: int) -> DataFrame:
    counts = (
        silver_tickets.groupBy("ticket_year", F.month("ticket_time").alias("month_of_year"))
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("ticket_year").between(first_year, last_year))
    )
    cal = calendar_months(silver_tickets.sparkSession, f"{first_year:04d}-01", f"{last_year:04d}-12").select(
        F.floor(F.col("month_index") / 12).cast("int").alias("ticket_year"),
        (F.pmod(F.col("month_index"), F.lit(12)) + 1).cast("int").alias("month_of_year"),
    )
    return cal.join(counts, ["ticket_year", "month_of_year"], "left").select(
        "ticket_year", "month_of_year", F.coalesce("c", F.lit(0)).cast("long").alias("c")
    )


def seasonal_index(silver_tickets: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Mean over the years of a month's count relative to its year's average month."""
    grid = _year_month_grid(silver_tickets, first_year, last_year)
    totals = grid.groupBy("ticket_year").agg(F.sum("c").alias("t"))
    return (
        grid.join(totals, "ticket_year")
        .where(F.col("t") > 0)
        .groupBy("month_of_year")
        .agg(F.avg(F.col("c") / (F.col("t") / 12.0)).alias("seasonal_index"))
        .select(F.col("month_of_year").cast("int"), F.col("seasonal_index").cast("double"))
    )


def monthly_anomalies(calendar_counts: DataFrame, threshold: float = 2.0) -> DataFrame:
    """z-score of each month against its year's twelve months; |z| above the threshold is an anomaly."""
    year = F.substring("ticket_month_str", 1, 4)
    w = Window.partitionBy(year)
    mean = F.avg("ticket_count").over(w)
    sd = F.stddev_pop("ticket_count").over(w)
    z = F.when(sd != 0, (F.col("ticket_count") - mean) / sd)
    return calendar_counts.select("ticket_month_str", "ticket_count", z.cast("double").alias("z_score")).select(
        "ticket_month_str",
        "ticket_count",
        "z_score",
        F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def yearly_trend_fit(silver_tickets: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Least-squares line through yearly totals of the period, its r2 and next year's projection."""
    spark = silver_tickets.sparkSession
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(F.col("id").cast("int").alias("ticket_year"))
    totals = (
        silver_tickets.groupBy("ticket_year")
        .agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("ticket_year").between(first_year, last_year))
    )
    pts = years.join(totals, "ticket_year", "left").select(
        F.col("ticket_year").cast("double").alias("x"), F.coalesce("total", F.lit(0)).cast("double").alias("y")
    )
    fit = pts.agg(
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.col("sxy") / F.col("sxx")
    intercept = F.col("my") - slope * F.col("mx")
    r2 = F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return fit.select(
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.cast("double").alias("r2"),
        (intercept + slope * F.lit(float(last_year + 1))).alias("forecast_2024"),
    )


def monthly_volume_forecast(calendar_counts: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the months after the period from a linear trend plus month-of-year effects.

    The model count = a + b*t + s(month) is fitted by least squares. With a
    free effect per month of year, the slope b is the pooled within-month
    slope and a + s(m) is month m's mean minus b times its mean t.
    """
    idx = month_index(F.col("ticket_month_str"))
    pts = calendar_counts.select(idx.alias("_idx"), F.col("ticket_count").cast("double").alias("y"))
    start = pts.select(F.min("_idx")).scalar()
    pts = pts.select((F.col("_idx") - start).alias("t"), "y", (F.pmod("_idx", F.lit(12)) + 1).alias("m"))
    by_month = pts.groupBy("m").agg(F.avg("t").alias("tm"), F.avg("y").alias("ym"))
    dev = pts.join(by_month, "m")
    slope = dev.select(
        (F.sum((F.col("t") - F.col("tm")) * (F.col("y") - F.col("ym"))) / F.sum((F.col("t") - F.col("tm")) ** 2))
    ).scalar()
    n = pts.select(F.count(F.lit(1))).scalar()
    spark = calendar_counts.sparkSession
    future = spark.range(0, horizon, numPartitions=1).select((n + F.col("id")).alias("t"))
    future = future.select("t", (F.lit(start) + F.col("t")).alias("_idx")).withColumn(
        "m", F.pmod("_idx", F.lit(12)) + 1
    )
    return future.join(by_month, "m").select(
        month_label(F.col("_idx")).alias("ticket_month_str"),
        (F.col("ym") - slope * F.col("tm") + slope * F.col("t")).cast("double").alias("forecast"),
    )


def weekday_hour_profile(silver_tickets: DataFrame) -> DataFrame:
    """Tickets and fees by day of week (1 = Monday) and hour of day."""
    return (
        silver_tickets.groupBy(
            (F.weekday("ticket_time") + 1).cast("int").alias("weekday"),
            F.hour("ticket_time").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("ticket_fee").alias("total_fees"))
        .where(F.col("weekday").isNotNull())
    )


def zone_mix_by_month(silver_tickets: DataFrame) -> DataFrame:
    """Per month: tickets, school-zone, work-zone and both-zone tickets, and the school share."""
    school = F.coalesce(F.col("school_zone_ind"), F.lit(False))
    work = F.coalesce(F.col("work_zone_ind"), F.lit(False))
    return (
        silver_tickets.groupBy("ticket_month_str")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(school).alias("school_zone"),
            F.count_if(work).alias("work_zone"),
            F.count_if(school & work).alias("both_zones"),
        )
        .where(F.col("ticket_month_str").isNotNull())
        .withColumn("school_share", (F.col("school_zone") / F.col("tickets")).cast("double"))
    )


def monthly_fee_revenue(silver_tickets: DataFrame) -> DataFrame:
    """Tickets and total fees charged per (ticket_year, ticket_month_str), null month included."""
    return silver_tickets.groupBy("ticket_year", "ticket_month_str").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("ticket_fee").cast("long").alias("total_fees")
    )


# DuckDB statements of the trends over the raw tables.

_MONTHLY_SQL = """,
monthly AS (SELECT ticket_year, ticket_month_str, count(*) AS ticket_count FROM silver_tickets GROUP BY ALL)
"""
YEARLY_TOTALS_SQL = SILVER_SQL + _MONTHLY_SQL + """
SELECT ticket_year, CAST(sum(ticket_count) AS BIGINT) AS total_tickets FROM monthly GROUP BY ticket_year
"""
PEAK_MONTH_BY_YEAR_SQL = SILVER_SQL + _MONTHLY_SQL + """
SELECT ticket_year, ticket_month_str, ticket_count FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_year ORDER BY ticket_count DESC, ticket_month_str) AS rn
  FROM monthly WHERE ticket_month_str IS NOT NULL) WHERE rn = 1
"""
YEAR_OVER_YEAR_SQL = SILVER_SQL + """,
yearly AS (SELECT ticket_year, count(*) AS total_tickets FROM silver_tickets
           WHERE ticket_year IS NOT NULL GROUP BY ticket_year)
SELECT c.ticket_year, c.total_tickets, c.total_tickets - p.total_tickets AS change,
       CAST(round(CAST(100 * (c.total_tickets - p.total_tickets) AS DECIMAL(38, 10)) / p.total_tickets, 2) AS DOUBLE)
         AS pct_change
FROM yearly c LEFT JOIN yearly p ON p.ticket_year = c.ticket_year - 1
"""
MONTH_OVER_MONTH_CHANGE_SQL = SILVER_SQL + """,
monthly AS (SELECT ticket_month_str, count(*) AS ticket_count,
                   CAST(substr(ticket_month_str, 1, 4) AS INTEGER) * 12 + CAST(substr(ticket_month_str, 6, 2) AS INTEGER)
                     AS idx
            FROM silver_tickets WHERE ticket_month_str IS NOT NULL GROUP BY ticket_month_str)
SELECT c.ticket_month_str, c.ticket_count, p.ticket_count AS prev_count, c.ticket_count - p.ticket_count AS change,
       CAST(round(CAST(100 * (c.ticket_count - p.ticket_count) AS DECIMAL(38, 10)) / p.ticket_count, 2) AS DOUBLE)
         AS pct_change
FROM monthly c LEFT JOIN monthly p ON p.idx = c.idx - 1
"""
MONTHLY_COUNTS_CALENDAR_SQL = SILVER_SQL + """,
cal AS (SELECT strftime(d, '%Y-%m') AS ticket_month_str
        FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(d))
SELECT cal.ticket_month_str, count(t.ticket_month_str) AS ticket_count
FROM cal LEFT JOIN silver_tickets t ON t.ticket_month_str = cal.ticket_month_str
GROUP BY cal.ticket_month_str
"""
ROLLING_THREE_MONTH_COUNTS_SQL = SILVER_SQL + """,
cal AS (SELECT strftime(d, '%Y-%m') AS ticket_month_str, d
        FROM range(DATE '2019-11-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(d)),
counts AS (SELECT cal.ticket_month_str, cal.d, count(t.ticket_month_str) AS ticket_count
           FROM cal LEFT JOIN silver_tickets t ON t.ticket_month_str = cal.ticket_month_str GROUP BY ALL)
SELECT ticket_month_str, ticket_count, rolling_3m FROM (
  SELECT *, CAST(sum(ticket_count) OVER (ORDER BY d ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3m
  FROM counts) WHERE d >= DATE '2020-01-01'
"""
WEEKDAY_HOUR_PROFILE_SQL = SILVER_SQL + """
SELECT CAST(isodow(ticket_time) AS INTEGER) AS weekday, CAST(hour(ticket_time) AS INTEGER) AS hour,
       count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM silver_tickets WHERE ticket_time IS NOT NULL GROUP BY ALL
"""
ZONE_MIX_BY_MONTH_SQL = SILVER_SQL + """
SELECT ticket_month_str, count(*) AS tickets,
       count(*) FILTER (WHERE school_zone_ind) AS school_zone,
       count(*) FILTER (WHERE work_zone_ind) AS work_zone,
       count(*) FILTER (WHERE school_zone_ind AND work_zone_ind) AS both_zones,
       count(*) FILTER (WHERE school_zone_ind) / count(*) AS school_share
FROM silver_tickets WHERE ticket_month_str IS NOT NULL GROUP BY ticket_month_str
"""
MONTHLY_FEE_REVENUE_SQL = SILVER_SQL + """
SELECT ticket_year, ticket_month_str, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM silver_tickets GROUP BY ALL
"""
SEASONAL_INDEX_SQL = SILVER_SQL + """,
grid AS (SELECT y AS ticket_year, m AS month_of_year FROM range(2020, 2024) a(y), range(1, 13) b(m)),
counts AS (SELECT ticket_year, month(ticket_time) AS month_of_year, count(*) AS c FROM silver_tickets
           WHERE ticket_year BETWEEN 2020 AND 2023 GROUP BY ALL),
full_grid AS (SELECT g.ticket_year, g.month_of_year, coalesce(c.c, 0) AS c
              FROM grid g LEFT JOIN counts c USING (ticket_year, month_of_year)),
totals AS (SELECT ticket_year, sum(c) AS t FROM full_grid GROUP BY ticket_year)
SELECT CAST(month_of_year AS INTEGER) AS month_of_year, avg(c / (t / 12.0)) AS seasonal_index
FROM full_grid JOIN totals USING (ticket_year) WHERE t > 0 GROUP BY month_of_year
"""
MONTHLY_ANOMALIES_SQL = MONTHLY_COUNTS_CALENDAR_SQL.replace(
    "SELECT cal.ticket_month_str, count(t.ticket_month_str) AS ticket_count",
    ", counted AS (SELECT cal.ticket_month_str, count(t.ticket_month_str) AS ticket_count",
).replace(
    "GROUP BY cal.ticket_month_str",
    """GROUP BY cal.ticket_month_str),
stats AS (SELECT *, avg(ticket_count) OVER (PARTITION BY substr(ticket_month_str, 1, 4)) AS mu,
                 stddev_pop(ticket_count) OVER (PARTITION BY substr(ticket_month_str, 1, 4)) AS sd FROM counted)
SELECT ticket_month_str, ticket_count, CASE WHEN sd <> 0 THEN (ticket_count - mu) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd <> 0 THEN (ticket_count - mu) / sd END) > 2, FALSE) AS is_anomaly
FROM stats""",
)
