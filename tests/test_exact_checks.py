"""Queries without reference SQL, checked against brute force or exact arithmetic on built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from citelake import jobs
from citelake.operators import graph, ranking, sketches, trends
from citelake.operators.silver import clean_tickets


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    # A long chain, a star, a cycle and an isolated pair; ids are made up.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("s", f"leaf{i}") for i in range(30)]
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("x", "y"), ("z", "z")]
    got = {r["node"]: r["label"] for r in graph.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _union_find(edges)


def test_owner_plate_components_small(spark):
    autos = spark.createDataFrame(
        [("b", "P1"), ("a", "P1"), ("a", "P2"), ("c", "P2"), ("d", "P9"), ("d", "P9")],
        "person_id string, license_plate string",
    )
    rows = {r["person_id"]: tuple(r)[1:] for r in graph.owner_plate_components(autos).collect()}
    assert rows == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "d": ("d", 1, 1)}


def test_person_identity_clusters_small(spark):
    people = spark.createDataFrame(
        [
            ("1", "Ana Lee", dt.date(1990, 1, 1)),
            ("2", "ana lee ", dt.date(1990, 1, 1)),
            ("2", "Bo", None),
            ("3", "Bo", None),
            ("4", "", dt.date(1990, 1, 1)),
            ("5", "", dt.date(1990, 1, 1)),
            ("6", "Café", dt.date(2000, 1, 1)),
            ("7", "Café", dt.date(2000, 1, 1)),
        ],
        "id string, full_name string, date_of_birth date",
    )
    rows = {r["id"]: tuple(r)[1:] for r in graph.person_identity_clusters(people).collect()}
    assert rows["1"] == ("1", 2, 3) and rows["2"] == ("1", 2, 3)
    assert rows["3"] == ("3", 1, 1)
    assert rows["4"] == ("4", 1, 1) and rows["5"] == ("5", 1, 1)
    assert rows["6"] == ("6", 2, 2) and rows["7"] == ("6", 2, 2)


def test_heavy_hitters_bounds(spark, sf001):
    tickets = jobs.silver_tickets(spark, sf001)
    n = tickets.count()
    exact = {r["officer_id"]: r["c"] for r in tickets.groupBy("officer_id").count().withColumnRenamed("count", "c").collect()}
    got = {r["officer_id"]: r["est_tickets"] for r in sketches.heavy_hitters(tickets.repartition(7), "officer_id").collect()}
    for oid, c in exact.items():
        if c >= 0.01 * n:
            assert oid in got
    for oid, est in got.items():
        assert exact[oid] >= 0.005 * n
        assert abs(est - exact[oid]) <= 0.001 * n


def test_distinct_plates_and_quantiles_within_bounds(spark, sf001):
    tickets = jobs.silver_tickets(spark, sf001)
    exact = {
        r["ticket_month_str"]: r["c"]
        for r in tickets.where("ticket_month_str is not null")
        .groupBy("ticket_month_str").agg(F.countDistinct("license_plate").alias("c")).collect()
    }
    est = {r[0]: r[1] for r in sketches.approx_distinct_plates_by_month(tickets).collect()}
    assert set(est) == set(exact)
    for m, c in exact.items():
        assert abs(est[m] - c) <= 0.05 * c
    counts = sorted(r[0] for r in tickets.groupBy("license_plate").count().select("count").collect())
    p = len(counts)
    for q, v in sketches.tickets_per_plate_quantiles(tickets).collect():
        if q == 1.0:
            assert v == counts[-1]
        else:
            lo = np.searchsorted(counts, v, side="left")
            hi = np.searchsorted(counts, v, side="right")
            assert lo - 0.01 * p <= q * p <= hi + 0.01 * p


def test_audit_sample_is_a_reproducible_subset(spark, sf001):
    tickets = jobs.silver_tickets(spark, sf001)
    a = jobs.audit_sample_by_month(spark, sf001)
    b = jobs.audit_sample_by_month(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(tickets).count() == 0
    per_month = {r[0]: r[1] for r in tickets.where("ticket_month_str is not null").groupBy("ticket_month_str").count().collect()}
    for m, k in a.groupBy("ticket_month_str").count().collect():
        n = per_month[m]
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2


def test_trend_fit_and_forecast_match_numpy(spark, sf001):
    cal = jobs.monthly_counts_calendar(spark, sf001)
    y = np.array([r["ticket_count"] for r in cal.orderBy("ticket_month_str").collect()], dtype=float)
    t = np.arange(48)
    x = np.column_stack([np.ones(48), t] + [(t % 12 == m).astype(float) for m in range(1, 12)])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    tf = np.arange(48, 60)
    xf = np.column_stack([np.ones(12), tf] + [(tf % 12 == m).astype(float) for m in range(1, 12)])
    want = xf @ coef
    got = [r["forecast"] for r in trends.monthly_volume_forecast(cal).orderBy("ticket_month_str").collect()]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-6)

    yearly = y.reshape(4, 12).sum(axis=1)
    years = np.arange(2020, 2024, dtype=float)
    slope, intercept = np.polyfit(years, yearly, 1)
    fit = jobs.yearly_trend_fit(spark, sf001).first()
    resid = yearly - (intercept + slope * years)
    r2 = 1 - (resid**2).sum() / ((yearly - yearly.mean()) ** 2).sum()
    assert np.isclose(fit["slope"], slope) and np.isclose(fit["intercept"], intercept, rtol=1e-6)
    assert np.isclose(fit["r2"], r2) and np.isclose(fit["forecast_2024"], intercept + slope * 2024, rtol=1e-6)


def test_spender_line_format(spark):
    rows = spark.createDataFrame(
        [(1, "p1", "Ada Stone", 660), (10, "p2", "Ünïcode Näme", 30), (2, "p3", "X" * 30, 5)],
        "rank int, person_id string, full_name string, total_fees_paid bigint",
    )
    lines = {r["rank"]: r["line"] for r in ranking.spender_report(rows).collect()}
    assert lines[1] == "# 1  Ada Stone                  $660"
    assert lines[10] == "#10  " + "Ünïcode Näme".ljust(25) + "  $30"
    assert lines[2] == "# 2  " + "X" * 30 + "  $5"


def test_ticket_cleaning_edge_values(spark):
    raw = spark.createDataFrame(
        [
            ("A", "1", "2021-02-28 23:59:59", " TRUE", "no", "f"),
            ("A", "1", "2021-02-29 00:00:00", "1", "Y", "f"),
            ("A", "1", "2021-1-2 03:04:05", "N/A", None, "f"),
            ("A", "1", "2021-01-02T03:04:05", "yes", "0", "f"),
            ("A", "1", "20210-01-02 03:04:05", "", "false", "f"),
            ("", "", "2021-01-02 03:04:05.5", "t", "t", "f"),
            (None, "1", "2021-01-02 03:04:05", "true", "true", "f"),
        ],
        "license_plate string, officer_id string, ticket_time string, school_zone_ind string, work_zone_ind string, source_file string",
    )
    rows = clean_tickets(raw).collect()
    assert len(rows) == 6
    assert rows[0]["ticket_time"] == dt.datetime(2021, 2, 28, 23, 59, 59) and rows[0]["ticket_fee"] == 60
    assert [r["ticket_time"] for r in rows[1:]] == [None] * 5
    assert rows[1]["ticket_fee"] == 120 and rows[2]["ticket_fee"] == 30 and rows[5]["ticket_fee"] == 120
    assert rows[2]["school_zone_ind"] is None and rows[3]["work_zone_ind"] is False
