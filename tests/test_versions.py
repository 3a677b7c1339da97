"""Versions of the store: what readers see during, after and without a finished load."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from citelake.plans import pipeline
from citelake.plans.store import LakeStore
from citelake.sources.tables import BRONZE_SCHEMAS


@pytest.fixture
def store(spark, tmp_path):
    return LakeStore(spark, str(tmp_path / "lake"))


def test_a_load_appears_whole_or_not_at_all(spark, store):
    store.write(spark.range(3), "gold", "a")
    reader = LakeStore(spark, store.root)
    with pytest.raises(ZeroDivisionError), store.load():
        store.write(spark.range(9), "gold", "a")
        assert store.read("gold", "a").count() == 9 and reader.read("gold", "a").count() == 3
        1 / 0
    assert store.read("gold", "a").count() == 3 and store.versions() == [1]
    with store.load():
        store.write(spark.range(5), "gold", "a")
        store.write(spark.range(6), "gold", "b")
        assert reader.try_read("gold", "b") is None
    assert [reader.read("gold", t).count() for t in "ab"] == [5, 6]


def test_rows_read_before_a_load_stay_readable(spark, store):
    store.write(spark.range(3), "gold", "a")
    before = store.read("gold", "a")
    store.write(spark.range(4), "gold", "a")
    assert before.count() == 3 and store.at(1).read("gold", "a").count() == 3


def test_restoring_brings_a_version_back_and_keeps_the_others(spark, store):
    for n in (3, 4):
        store.write(spark.range(n), "gold", "a")
    assert store.restore(1) == 3
    assert [store.at(v).read("gold", "a").count() for v in store.versions()] == [3, 4, 3]
    assert store.read("gold", "a").count() == 3


def test_a_version_number_is_taken_once(spark, store, monkeypatch):
    store.write(spark.range(3), "gold", "a")
    monkeypatch.setattr(LakeStore, "versions", lambda self: [])  # as another writer saw it a moment earlier
    with pytest.raises(Exception, match="FileAlreadyExists"):
        store._publish({})


def test_changes_between_versions_count_copies(spark, store):
    raw = {e: spark.createDataFrame([], s) for e, s in BRONZE_SCHEMAS.items()}
    none = spark.createDataFrame([], "file_name string, body string")

    def people(*ids):
        return spark.createDataFrame([(i, "A", None, "Police Officer", None, "f") for i in ids], BRONZE_SCHEMAS["people"])

    pipeline.rebuild(store, none, {**raw, "people": people("1", "2", "2", None)})
    pipeline.rebuild(store, none, {**raw, "people": people("1", "1", "2", "3")})
    rows = {(r.layer, r.table_name): tuple(r)[2:] for r in pipeline.version_changes(store, 2, 1).collect()}
    assert rows["bronze", "people"] == (4, 2, 2) and rows["silver", "people"] == (4, 2, 1)
    assert len(rows) == 9 and Counter(rows.values())[0, 0, 0] == 7
    first = {(r.layer, r.table_name): tuple(r)[2:] for r in pipeline.version_changes(store, 1).collect()}
    assert first["silver", "people"] == (3, 3, 0)


def test_a_restored_version_is_not_compared_anew(spark, store):
    """Three versions with two contents: each table is read twice, and only digests of its rows are shuffled."""
    raw = {e: spark.createDataFrame([("1", None, "a", None, "b", "f")], s) for e, s in BRONZE_SCHEMAS.items()}
    none = spark.createDataFrame([], "file_name string, body string")
    pipeline.rebuild(store, none, raw)
    swapped = spark.createDataFrame([("1", "a", None, None, "b", "f")], BRONZE_SCHEMAS["people"])
    pipeline.rebuild(store, none, {**raw, "people": swapped})
    history = pipeline.version_history(store, [1, 2, store.restore(1)])
    rows = {(r.version, r.layer, r.table_name): tuple(r)[3:] for r in history.collect()}
    assert len(rows) == 27 and [rows[v, "bronze", "people"] for v in (1, 2, 3)] == [(1, 1, 0), (1, 1, 1), (1, 1, 1)]
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 18


def test_landing_bodies_are_scanned_once_for_all_tables(spark, store, tmp_path):
    from citelake.sources.landing import parse_landing_files

    spark.createDataFrame([("a_people_1.csv", "id\n1\n")], "file_name string, body string").write.parquet(str(tmp_path / "landing"))
    landed = spark.read.parquet(str(tmp_path / "landing"))
    plan = parse_landing_files(landed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("MapInArrow parse(") == 1
    assert plan.count("MapInArrow") == 2  # the other one cuts large bodies
    pipeline.load_bronze(store, landed)
    assert store.read("bronze", "people").select(F.count("id")).first()[0] == 1
