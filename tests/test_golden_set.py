"""A hand-checked landing folder run through the real readers and every layer.

Five small batch files, each odd row pinning one rule; people, plates and
times are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from citelake.operators import gold, ranking, silver
from citelake.sources import automobiles_xml, people_csv, tickets_json
from citelake.sources.landing import read_landing_folder

FILES = {
    "b1_people_1.csv": (
        "id|first_name|last_name|profession|date_of_birth\n"
        '"p1"|" Ada "|"Stone"|"Police Officer"|"1980-01-31"\n'
        '"p2"|"Ben"|"Reed "|" police officer "|"1975-06-02"\n'
        '"p3"|"Cy"|"Lake"|"Baker"|"1990-02-30"\n'
        '""|"No"|"Key"|"Police Officer"|"1970-01-01"\n'
    ),
    "b2_people_2.csv": (
        "id|first_name|last_name|profession|date_of_birth\n"
        '"p4"|"Cy"|"Lake"|""|"2000-02-29"\n'
        '"p5"|""|"Moss"|"Retired Police Officer"|"1955-12-12"\n'
    ),
    "b1_automobiles_1.xml": (
        "<automobiles>\n"
        "<automobile><person_id>p3</person_id><license_plate> AAA-1 </license_plate><vin>V1</vin><color>red</color><year>2015</year></automobile>\n"
        "<automobile><person_id>p3</person_id><license_plate>BBB-2</license_plate><vin>V2</vin><color>blue</color><year>n/a</year></automobile>\n"
        "<automobile><person_id>p4</person_id><license_plate>CCC-3</license_plate><vin>V3</vin><color/><year>2020</year></automobile>\n"
        "<automobile><person_id>p5</person_id><license_plate>CCC-3</license_plate><vin>V4</vin><color>grey</color><year>2011</year></automobile>\n"
        "<automobile><license_plate>DDD-4</license_plate><vin>V5</vin><color>red</color><year>2012</year></automobile>\n"
        "<automobile><person_id>p1</person_id><vin>V6</vin><color>red</color><year>2013</year></automobile>\n"
        "<automobile><person_id>p9</person_id><license_plate>EEE-5</license_plate><vin>V7</vin><color>red</color><year>2014</year></automobile>\n"
        "</automobiles>\n"
    ),
    "b1_speeding_tickets_1.json": """{"speeding_tickets": [
  {"license_plate": "AAA-1", "officer_id": "p1", "ticket_time": "2021-12-31 23:59:59", "school_zone_ind": true, "work_zone_ind": true},
  {"license_plate": "BBB-2", "officer_id": "p1", "ticket_time": "2022-01-01 00:00:00", "school_zone_ind": true, "work_zone_ind": false},
  {"license_plate": "CCC-3", "officer_id": "p2", "ticket_time": "2022-01-15 08:00:00", "school_zone_ind": false, "work_zone_ind": true},
  {"license_plate": "CCC-3", "officer_id": "p2", "ticket_time": "2022-12-01 09:30:00", "school_zone_ind": null, "work_zone_ind": true},
  {"license_plate": "AAA-1", "officer_id": "p3", "ticket_time": "2022-12-02 10:00:00"},
  {"license_plate": " AAA-1", "officer_id": "p1", "ticket_time": "2022-12-03 11:00:00", "school_zone_ind": false, "work_zone_ind": false},
  {"license_plate": "EEE-5", "officer_id": "p2", "ticket_time": "bad", "school_zone_ind": false, "work_zone_ind": null},
  {"license_plate": null, "officer_id": "p1", "ticket_time": "2022-12-04 12:00:00", "school_zone_ind": true, "work_zone_ind": true},
  {"license_plate": "AAA-1", "officer_id": null, "ticket_time": "2022-12-05 13:00:00", "school_zone_ind": true, "work_zone_ind": true}
]}
""",
    "b2_speeding_tickets_2.json": '{"speeding_tickets": []}\n',
}


@pytest.fixture(scope="module")
def bronze(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, body in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    people = people_csv.people_rows(people_csv.parse_people_files(read_landing_folder(spark, folder, "people")))
    autos = automobiles_xml.automobile_rows(
        automobiles_xml.parse_automobile_files(read_landing_folder(spark, folder, "automobiles"))
    )
    tickets = tickets_json.ticket_rows(tickets_json.parse_ticket_files(read_landing_folder(spark, folder, "speeding_tickets")))
    return people, autos, tickets


def test_layer_sizes(bronze):
    people, autos, tickets = bronze
    assert (people.count(), autos.count(), tickets.count()) == (6, 7, 9)
    assert (silver.clean_people(people).count(), silver.clean_automobiles(autos).count(),
            silver.clean_tickets(tickets).count()) == (5, 5, 7)


def test_people_rules(bronze):
    rows = {r["id"]: r for r in silver.clean_people(bronze[0]).collect()}
    assert [rows[p]["is_officer"] for p in ("p1", "p2", "p3", "p4", "p5")] == [True, True, False, None, False]
    assert [rows[p]["full_name"] for p in ("p1", "p2", "p3", "p4", "p5")] == [
        "Ada Stone", "Ben Reed", "Cy Lake", "Cy Lake", "Moss"]
    assert rows["p3"]["date_of_birth"] is None and rows["p4"]["date_of_birth"] == dt.date(2000, 2, 29)


def test_gold_answers(bronze):
    people, autos, tickets = (silver.clean_people(bronze[0]), silver.clean_automobiles(bronze[1]),
                              silver.clean_tickets(bronze[2]))
    fees = sorted(r["ticket_fee"] for r in tickets.collect())
    assert fees == sorted([120, 60, 60, 60, 30, 30, 30])
    counts = {r["officer_id"]: r["tickets_issued"] for r in gold.officer_ticket_counts(tickets, people).collect()}
    assert counts == {"p1": 3, "p2": 3}
    assert ranking.top_officers(gold.officer_ticket_counts(tickets, people), k=1).first()["officer_id"] == "p1"
    monthly = {r["ticket_month_str"]: r["ticket_count"] for r in gold.monthly_ticket_counts(tickets).collect()}
    assert monthly == {"2022-12": 3, "2022-01": 2, "2021-12": 1, None: 1}
    top3 = [r["ticket_month_str"] for r in ranking.top_months(gold.monthly_ticket_counts(tickets), k=3).collect()]
    assert top3 == ["2022-12", "2022-01", "2021-12"]
    spenders = [(r["person_id"], r["total_fees_paid"]) for r in ranking.top_spenders(tickets, autos, people).orderBy("rank").collect()]
    assert spenders == [("p3", 210), ("p4", 120), ("p5", 120)]


def test_fail_mode_raises_on_bad_values(bronze):
    people, autos, tickets = bronze
    for df in (silver.clean_people(people, on_error="fail"), silver.clean_automobiles(autos, on_error="fail"),
               silver.clean_tickets(tickets, on_error="fail")):
        with pytest.raises(SparkRuntimeException, match="unparseable"):
            df.collect()


def test_fail_mode_raises_on_corrupt_and_malformed_files(spark):
    files = spark.createDataFrame(
        [("x_speeding_tickets_1.json", '{"speeding_tickets": [')], "file_name string, body string"
    )
    with pytest.raises(Exception):
        tickets_json.parse_ticket_files(files, on_error="fail").collect()
    xml = spark.createDataFrame([("x_automobiles_1.xml", "<automobiles><automobile><vin>V")], "file_name string, body string")
    with pytest.raises(Exception):
        automobiles_xml.parse_automobile_files(xml, on_error="fail").collect()
    assert automobiles_xml.parse_automobile_files(xml).first()["status"] == "corrupt"
    csv = spark.createDataFrame([("x_people_1.csv", 'id|first_name\n"1"|"a"|"b"\n')], "file_name string, body string")
    with pytest.raises(PythonException):
        people_csv.parse_people_files(csv, on_error="fail").collect()


def test_refresh_all_from_a_landing_folder_with_archives(spark):
    import zipfile

    from citelake.plans import pipeline
    from citelake.plans.store import LakeStore
    from citelake.sources.landing import read_landing

    folder = tempfile.mkdtemp(prefix="golden-zip-")
    names = sorted(FILES)
    for name in names[:2]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(FILES[name])
    with zipfile.ZipFile(os.path.join(folder, "drop_1.zip"), "w") as zf:
        for name in names[2:]:
            zf.writestr(name, FILES[name])
    store = LakeStore(spark, tempfile.mkdtemp(prefix="golden-store-"))
    report = pipeline.refresh_all(store, read_landing(spark, folder))
    assert [(r["rank"], r["person_id"], r["total_fees_paid"]) for r in report.collect()] == [
        (1, "p3", 210), (2, "p4", 120), (3, "p5", 120)]
    assert report.first()["line"] == "# 1  " + "Cy Lake".ljust(25) + "  $210"
