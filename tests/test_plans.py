"""Physical plans: what runs where, and how the hot keys are handled."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from pyspark.sql import functions as F

from citelake import jobs
from citelake.operators import gold, graph


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def test_silver_and_gold_run_without_python(spark, sf001):
    for job in (jobs.silver_people, jobs.silver_automobiles, jobs.silver_tickets, jobs.officer_ticket_counts,
                jobs.monthly_ticket_counts, jobs.top_spenders, jobs.ticket_owners):
        text = plan_text(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.monthly_ticket_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(license_plate), IsNotNull(officer_id)]" in text
    assert "ReadSchema: struct<license_plate:string,officer_id:string,ticket_time:string>" in text


def test_rankings_use_top_k_not_a_full_sort(spark, sf001):
    for job in (jobs.top_spenders, jobs.top_officers, jobs.top_months, jobs.months_ranked):
        text = plan_text(job(spark, sf001))
        assert "TakeOrderedAndProject" in text, job.__name__
    assert "WindowGroupLimit" in plan_text(jobs.top_spenders_by_year(spark, sf001))


@contextlib.contextmanager
def small_skew_limits(spark):
    """Every join shuffles, and partitions count as skewed from a few kilobytes on."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_plate_join_is_split(spark, sf001):
    tickets = jobs.silver_tickets(spark, sf001)
    hot = tickets.limit(1).select("license_plate").first()[0]
    # A third of all rows on one made-up hot plate.
    skewed = tickets.unionByName(
        tickets.limit(tickets.count() // 2).withColumn("license_plate", F.lit(hot))
    )
    with small_skew_limits(spark):
        owners = gold.ticket_owners(skewed, jobs.silver_automobiles(spark, sf001), jobs.silver_people(spark, sf001))
        owners.collect()
        text = plan_text(owners, "simple")
        assert "isFinalPlan=true" in text and "skew=true" in text


def test_an_empty_plate_is_joined_by_several_tasks(spark):
    """200 tickets and 20 vehicles without plate or owner id, and 60 people without id, make 240,000 triples."""
    tickets = spark.createDataFrame(
        [("", "2020-01", 30)] * 200, "license_plate string, ticket_month_str string, ticket_fee int"
    )
    vehicles = spark.createDataFrame([("", "")] * 20, "license_plate string, person_id string")
    people = spark.createDataFrame([("", f"Person {i}") for i in range(60)], "id string, full_name string")
    with small_skew_limits(spark):
        spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
        owners = gold.ticket_owners(tickets, vehicles, people)
        made = owners.groupBy(F.spark_partition_id().alias("task"), "full_name").count().collect()
    per_person, per_task = Counter(), Counter()
    for row in made:
        per_person[row["full_name"]] += row["count"]
        per_task[row["task"]] += row["count"]
    assert per_person == {f"Person {i}": 20 * 200 for i in range(60)}
    assert max(per_task.values()) <= 240_000 // 2


def test_the_centre_of_a_large_star_is_split(spark, tmp_path):
    """The steps of connected components read 200,000 links of one node in several tasks."""
    spark.range(1, 200_001).selectExpr("id as src", "0L as dst").write.parquet(str(tmp_path / "centre-smallest"))
    spark.range(1, 200_001).selectExpr("300000L as src", "id as dst").write.parquet(str(tmp_path / "centre-largest"))
    with small_skew_limits(spark):
        for step, links in ((graph._large_star, "centre-smallest"), (graph._small_star, "centre-largest")):
            moved = step(spark.read.parquet(str(tmp_path / links))).distinct()
            assert moved.count() == len(moved.collect()) == 200_000
            assert "skew=true" in plan_text(moved, "simple"), links
