"""Gold tables updated from totals equal those built anew from all tickets. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from citelake.plans import pipeline, totals
from citelake.plans.store import LakeStore
from citelake.sources.tables import BRONZE_SCHEMAS

HEADER = "id|first_name|last_name|profession|date_of_birth\n"
LANDED = [
    ("b_people_1.csv", HEADER + "3|New|Officer|Police Officer|\n1|Ada|Stone|Baker|\n"),
    ("b_automobiles_1.xml", "<automobiles><automobile><person_id>3</person_id><license_plate>P1</license_plate></automobile></automobiles>"),
    ("b_speeding_tickets_1.json", '{"speeding_tickets": [{"license_plate": "P1", "officer_id": "1", "ticket_time": "2021-01-02 03:04:05"}]}'),
    ("b_speeding_tickets_2.json", '{"speeding_tickets": [{"license_plate": "P2", "officer_id": "3"}, {"license_plate": null}]}'),
    ("a_speeding_tickets_0.json", '{"speeding_tickets": [{"license_plate": "P1", "officer_id": "1"}]}'),
    ("b_speeding_tickets_3.json", "[{"),
    ("notes.txt", ""),
]


@pytest.fixture
def raw(spark):
    rows = {
        "people": [("1", "Ada", "Stone", "Police Officer", None, "a"), ("2", "Bo", None, None, None, "a")],
        "automobiles": [("2", "P1", None, None, None, "a"), ("2", "P2", None, None, None, "a")],
        "speeding_tickets": [
            ("P1", "1", "2021-01-01 00:00:00", "true", None, "a_speeding_tickets_0.json"),
            ("P1", "3", "bad", None, None, "a_speeding_tickets_0.json"),
        ],
    }
    return {e: spark.createDataFrame(rows[e], schema) for e, schema in BRONZE_SCHEMAS.items()}


def gold(store):
    return {t: sorted(map(repr, store.read("gold", t).collect())) for t in totals.GOLD_VALUES}


def test_updates_equal_a_full_rebuild_and_count_files_once(spark, tmp_path, raw):
    landed = spark.createDataFrame(LANDED, "file_name string, body string")
    store, rebuilt = LakeStore(spark, str(tmp_path / "a")), LakeStore(spark, str(tmp_path / "b"))
    totals.start(store, *raw.values())
    pipeline.rebuild(rebuilt, landed.limit(0), raw)
    assert gold(store) == gold(rebuilt)
    assert totals.add_files(store, landed.limit(2)) == 2
    assert totals.add_files(store, landed) == 3  # one ticket file is loaded already, one file is of no entity
    assert totals.add_files(store, landed) == 0
    pipeline.rebuild(rebuilt, landed.where("file_name like 'b%'"), raw)
    assert gold(store) == gold(rebuilt)
    changes = {tuple(r) for r in totals.gold_changes(store, 1, store.versions()[-1]).collect()}
    assert changes == {
        ("officer_ticket_counts", "1", "Ada Stone", 1, 2),
        ("officer_ticket_counts", "3", "New Officer", None, 2),
        ("monthly_ticket_counts", "2021-01", None, 1, 2),
        ("monthly_ticket_counts", None, None, 1, 2),
        ("top_spenders", "2", "Bo", 90, 150),
        ("top_spenders", "3", "New Officer", None, 120),
    }


def test_a_stopped_update_counts_nothing(spark, tmp_path, raw, monkeypatch):
    landed = spark.createDataFrame(LANDED, "file_name string, body string")
    store = LakeStore(spark, str(tmp_path / "a"))
    totals.start(store, *raw.values())
    before = gold(store)
    with monkeypatch.context() as patched:
        patched.setattr(totals, "_write_gold", lambda store: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            totals.add_files(store, landed)
    assert gold(store) == before and totals.add_files(store, landed) == 5
