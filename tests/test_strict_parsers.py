"""Batch bodies that are nearly right. All bodies are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from citelake import jobs
from citelake.operators import graph, owners, sketches
from citelake.plans import incremental
from citelake.plans.store import LakeStore
from citelake.sources import automobiles_xml, people_csv, tickets_json

HEADER = "id|first_name|last_name|profession|date_of_birth\n"


def people(body):
    rows = people_csv.parse_people_body("f.csv", body)
    return [r[6:] for r in rows if r[2] == "ok"], [r[5] for r in rows if r[2] == "malformed"]


def test_long_fields_load():
    good, bad = people(HEADER + f'1|"{"x" * 200_000}"|b|c|d\n2|a|b|c|d\n')
    assert [len(r[1]) for r in good] == [200_000, 1] and bad == []


def test_open_quote_sends_the_rest_to_quarantine():
    rest = '2|"open|b|c|d\n' + "3|a|b|c|d\n" * 100_000
    good, bad = people(HEADER + "1|a|b|c|d\n" + rest)
    assert [r[0] for r in good] == ["1"] and bad == [rest.removesuffix("\n")]


def test_lone_carriage_return_is_data():
    good, bad = people(HEADER.replace("\n", "\r\n") + "1|a\rb|c|d|e\r\n2|\"x\r\ny\"|c|d|e\r\n")
    assert [r[1] for r in good] == ["a\rb", "x\r\ny"] and bad == []


def test_broken_header_quarantines_every_record():
    good, bad = people('id|"first"name|x\n1|a|b\n2|c|d\n')
    assert good == [] and bad == ['id|"first"name|x', "1|a|b", "2|c|d"]


def test_records_keep_their_text_in_quarantine():
    assert people(HEADER + '1|"a"x|b|c|d\n2|a\n3|a|b|c|d\n')[1] == ['1|"a"x|b|c|d', "2|a"]


ENVELOPE = '{"speeding_tickets": [{"license_plate": "A", "officer_id": 7}%s]}'


@pytest.mark.parametrize(
    "body, plates",
    [
        (ENVELOPE % "", ["A"]),
        (ENVELOPE % ', 5, {"license_plate": "B"}', ["A", None, "B"]),
        (ENVELOPE % "" + " trailing", None),
        ((ENVELOPE % "") * 2, None),
        (ENVELOPE % "" + "," + ENVELOPE % "", None),
        (ENVELOPE % "" + "}", None),
        ((ENVELOPE % "").replace('"', "'"), None),
        (ENVELOPE % ', {"officer_id": NaN}', None),
        ('{"speeding_tickets": []}', []),
        ('\ufeff {"other": [1, {"speeding_tickets": [{}]}], "speeding_tickets" : [ {"license_plate": "A"} ] } ', ["A"]),
        ('{"speeding_tickets": [{"license_plate": "A"},]}', None),
        ('{"speeding_tickets": [{"license_plate": "A"}],}', None),
        ('{"speeding_tickets": null}', []),
        ("[" * 200_000, None),
        ("{}", []),
        ("[]", []),
        ("", None),
    ],
)
def test_json_must_be_one_document(spark, body, plates):
    parsed = tickets_json.parse_ticket_files(spark.createDataFrame([("f.json", body)], "file_name string, body string"))
    assert (parsed.first()["status"] == "corrupt") == (plates is None)
    assert [r.license_plate for r in tickets_json.ticket_rows(parsed).collect()] == (plates or [])


@pytest.mark.parametrize(
    "value, text",
    [
        ("1.50", "1.50"),
        ("1e3", "1e3"),
        ("-0", "-0"),
        ("12345678901234567890123", "12345678901234567890123"),
        ('"costs 1.50, or 1e3"', "costs 1.50, or 1e3"),
        (r'"a\"b\u00e9\n"', 'a"bé\n'),
        ("true", "true"),
        ("null", None),
        ('{"a": [1.0, "x"]}', '{"a":[1.0,"x"]}'),
        ('"' + "\\\\x" * 300_000 + '"', "\\x" * 300_000),
    ],
)
def test_json_values_are_text_as_written(value, text):
    assert list(tickets_json.iter_records('{"speeding_tickets": [{"officer_id": %s}]}' % value)) == [(None, text, None, None, None)]


CAR = "<automobile><vin>V</vin></automobile>"


@pytest.mark.parametrize(
    "body, good",
    [
        (f'<?xml version="1.0"?>\n<!-- cars -->\n<automobiles>{CAR}</automobiles>\n', True),
        (f"<cars>{CAR}</cars>", False),
        (f"<automobiles>{CAR}</automobiles> text", False),
        (f"<automobiles>{CAR}</automobiles><automobiles>{CAR}</automobiles>", False),
        (f"<automobiles>{CAR}", False),
        (f"<automobiles>{CAR}</automobiles>" + "\n" * 200_000, True),
        (f"<!DOCTYPE automobiles [<!ELEMENT vin (#PCDATA)> <!ENTITY v 'V'>]><automobiles>{CAR}</automobiles>", True),
        (f"<automobiles><!-- </automobiles> -->{CAR}<![CDATA[</automobiles>]]></automobiles>", True),
        ("<automobiles><automobile><VIN>W</VIN><vin>V</vin></automobile></automobiles>", True),
        (f"<automobiles><part>{CAR}</part>{CAR}</automobiles>", True),
    ],
)
def test_xml_must_be_one_document(spark, body, good):
    parsed = automobiles_xml.parse_automobile_files(spark.createDataFrame([("f.xml", body)], "file_name string, body string"))
    assert (parsed.first()["status"] == "corrupt") != good
    assert [r.vin for r in automobiles_xml.automobile_rows(parsed).collect()] == ["V"] * good


@pytest.mark.parametrize("links", [50, 5_000])
def test_long_chains_are_one_component(spark, links):
    ids = list(range(links))
    random.Random(links).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert {r.label for r in graph.connected_components(edges).collect()} == {0}


def test_sample_does_not_depend_on_partitions(spark, tmp_path):
    spark.range(20_000).selectExpr("id % 10 as v").coalesce(1).write.parquet(str(tmp_path / "t"))
    one = sketches.sampled_rows(spark.read.parquet(str(tmp_path / "t")).select("v"), seed=7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        many = sorted(r.v for r in sketches.sampled_rows(spark.read.parquet(str(tmp_path / "t")).select("v"), seed=7).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert many == sorted(r.v for r in one.collect()) and 120 < len(many) < 280


def test_files_taken_over_by_the_base_count_once(spark, tmp_path):
    columns = "license_plate string, officer_id string, ticket_time string, school_zone_ind string, work_zone_ind string, source_file string"
    name = "b_speeding_tickets_{}.json"
    landed = spark.createDataFrame([(name.format(i), ENVELOPE % "") for i in (1, 2)], "file_name string, body string")
    store = LakeStore(spark, str(tmp_path))
    base = spark.createDataFrame([], columns)
    assert incremental.append_new_ticket_files(store, base, landed)["files"] == 2
    base = spark.createDataFrame([("A", "7", None, None, None, name.format(i)) for i in (2, 3)], columns)
    landed = landed.union(spark.createDataFrame([(name.format(i), ENVELOPE % "") for i in (3, 4)], "file_name string, body string"))
    assert incremental.append_new_ticket_files(store, base, landed)["files"] == 1
    assert sorted(r.source_file[-6] for r in incremental.ticket_table(store, base).collect()) == ["1", "2", "3", "4"]


def test_repeated_upsert_writes_nothing(spark, sf001):
    jobs.upsert_silver_people(spark, sf001).count()
    store = jobs._store(spark, "upsert_silver_people", sf001)
    from citelake.sources import tables

    landed = incremental.landed_people(tables.read_landing_files(spark, sf001))
    updates = incremental.with_arrival(landed, tables.read_batch_files(spark, sf001))
    assert incremental.upsert_people(store, updates) == {"ids_written": 0}


def test_repeat_intervals_merge_repeated_tickets(spark):
    day = lambda n, h=0: datetime(2024, 1, n, h)
    rows = [("A", day(1)), ("A", day(1)), ("A", day(3, 12)), ("a", day(2)), ("B", None), ("B", day(5)), (None, day(1)), ("A", day(4))]
    found = owners.repeat_intervals(spark.createDataFrame(rows, "license_plate string, ticket_time timestamp")).collect()
    assert sorted(tuple(r) for r in found) == [("A", day(3, 12), day(1), 2.5), ("A", day(4), day(3, 12), 0.5)]
