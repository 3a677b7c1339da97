"""Bills and zipped deliveries on small inputs made up for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from citelake.operators import dated
from citelake.plans import pipeline
from citelake.plans.store import LakeStore


def test_each_ticket_is_billed_once_to_the_owner_at_the_time(spark):
    files = spark.createDataFrame([("a", datetime(2021, 1, 1)), ("b", datetime(2022, 1, 1))], "file_name string, arrived_at timestamp")
    cars = [("P", "1", "a"), ("P", "2", "b"), ("P", "3", "b"), ("P", "9", "unlisted"), ("Q", "4", "b")]
    autos = spark.createDataFrame(cars, "license_plate string, person_id string, source_file string")
    rows = [
        ("P", "2020-05-01 00:00:00", "1"),  # before any registration
        ("P", "2021-05-01 00:00:00", "1"),
        ("P", "2022-01-01 00:00:00", "3"),  # equal dates: the greatest id
        ("P", None, "1"),
        ("Q", "bad", "4"),
        ("R", "2022-05-01 00:00:00", None),
    ]
    raw = [(p, "7", t, None, "true", f) for p, t, _ in rows for f in ("x", "y", "x")]
    schema = "license_plate string, officer_id string, ticket_time string, school_zone_ind string, work_zone_ind string, source_file string"
    bills = dated.ticket_bills(spark.createDataFrame(raw, schema), autos, files).collect()
    got = sorted((b.license_plate, str(b.ticket_time), b.person_id or "", b.ticket_fee) for b in bills)
    assert got == sorted((p, str(None if t == "bad" else t), o or "", 60) for p, t, o in rows)


def test_zipped_batches_load_and_report_every_member(spark, tmp_path):
    def packed(members: list[tuple[str, bytes]]) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for name, data in members:
                z.writestr(name, data)
        return out.getvalue()

    people = b"id|first_name|last_name|profession|date_of_birth\n1|A|B|C|2000-01-01\n2|A\n"
    tickets = b'{"speeding_tickets": [{"license_plate": "P"}, {"license_plate": "Q"}]}'
    first = packed([
        ("citation_data/", b""), ("citation_data/a_people_1.csv", people), ("citation_data/old/a_people_1.csv", people),
        ("a_people_1.csv", people), ("citation_data/a_speeding_tickets_1.json", tickets), ("citation_data/README.txt", b"x"),
        ("citation_data/a_automobiles_1.xml", b"<automobiles><automobile>"), ("citation_data/b_people_1.csv", b"\xff\xfe"),
    ])
    archives = [("1.zip", first), ("2.zip", packed([("citation_data/a_people_1.csv", people)])), ("3.zip", first[:200]), ("4.zip", b"")]
    table = spark.createDataFrame([(n, bytearray(c)) for n, c in archives], "archive string, content binary")
    store = LakeStore(spark, str(tmp_path))
    for _ in range(2):  # a second run leaves the same tables
        got = {(r.archive, r.member): (r.entity, r.status, r.records) for r in pipeline.load_archives(store, table).collect()}
        assert got == {
            ("1.zip", "citation_data/a_people_1.csv"): ("people", "loaded", 1),
            ("1.zip", "citation_data/old/a_people_1.csv"): (None, "skipped", 0),
            ("1.zip", "a_people_1.csv"): (None, "skipped", 0),
            ("1.zip", "citation_data/a_speeding_tickets_1.json"): ("speeding_tickets", "loaded", 2),
            ("1.zip", "citation_data/README.txt"): (None, "skipped", 0),
            ("1.zip", "citation_data/a_automobiles_1.xml"): ("automobiles", "corrupt", 0),
            ("1.zip", "citation_data/b_people_1.csv"): ("people", "corrupt", 0),
            ("2.zip", "citation_data/a_people_1.csv"): ("people", "loaded", 1),
            ("3.zip", None): (None, "corrupt", 0),
            ("4.zip", None): (None, "corrupt", 0),
        }
        assert store.read("bronze", "people").count() == 2 and store.read("bronze", "speeding_tickets").count() == 2
        assert store.read("quarantine", "people").count() == 2
