"""Invariants: totals add up, partitioning does not matter, reruns change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from citelake import jobs
from citelake.operators import gold, ranking, trends
from citelake.plans import pipeline
from citelake.plans.store import LakeStore
from citelake.session import work_root
from citelake.sources import tables


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_monthly_and_yearly_totals_sum_to_silver_count(spark, sf001):
    n = jobs.silver_tickets(spark, sf001).count()
    monthly = jobs.monthly_ticket_counts(spark, sf001)
    assert monthly.agg(F.sum("ticket_count")).first()[0] == n
    assert trends.yearly_totals(monthly).agg(F.sum("total_tickets")).first()[0] == n
    assert jobs.monthly_fee_revenue(spark, sf001).agg(F.sum("total_fees")).first()[0] == (
        jobs.silver_tickets(spark, sf001).agg(F.sum("ticket_fee")).first()[0]
    )


def test_results_do_not_depend_on_partitioning(spark, sf001):
    people, autos = jobs.silver_people(spark, sf001), jobs.silver_automobiles(spark, sf001)
    results = []
    for parts in (1, 3, 17):
        tickets = jobs.silver_tickets(spark, sf001).repartition(parts)
        results.append(
            (
                _rows(gold.officer_ticket_counts(tickets, people)),
                _rows(ranking.top_spenders(tickets, autos.repartition(parts), people)),
                _rows(ranking.top_months(gold.monthly_ticket_counts(tickets))),
            )
        )
    assert results[0] == results[1] == results[2]


def test_refresh_twice_leaves_the_same_tables(spark, sf001):
    store = LakeStore(spark, work_root(spark, "test_refresh_twice"))
    landed = tables.read_landing_files(spark, sf001)
    raw = {e: tables.read_bronze(spark, sf001, e) for e in pipeline.ENTITIES}
    first = _rows(pipeline.refresh_all(store, landed, raw))
    sizes = {(layer, t): store.read(layer, t).count() for layer in ("bronze", "silver") for t in pipeline.ENTITIES}
    second = _rows(pipeline.refresh_all(store, landed, raw))
    assert first == second
    assert sizes == {(layer, t): store.read(layer, t).count() for layer in ("bronze", "silver") for t in pipeline.ENTITIES}
