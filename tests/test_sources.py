"""Batch file parsing: CSV, XML and JSON bodies built here, with odd rows on purpose.

All names, ids and plates below are made up for the tests.
"""

from __future__ import annotations

from citelake.plans import pipeline
from citelake.plans.store import LakeStore
from citelake.session import work_root
from citelake.sources import automobiles_xml, people_csv, tickets_json
from citelake.sources.landing import select_landing
from citelake.sources.validate import validate_landing_files

PEOPLE_OK = 'id|first_name|last_name|profession|date_of_birth\r\n"p1"|" Ada "|"St""one"|"Police Officer"|"1980-01-31"\r\n"p2"|"Ben"||"x|y"|""\r\n'
PEOPLE_REORDERED = 'date_of_birth|id|first_name|last_name|profession\n"1975-06-02"|"p3"|"Cy"|"Lake"|"Baker"\n'
PEOPLE_BAD = 'id|first_name|last_name|profession|date_of_birth\n"p4"|"A"|"B"|"C"|"D"|"extra"\n"p5"|"multi\nline"|"B"|"C"|"D"\n"p6"|"open'
PEOPLE_HEADER_ONLY = "id|first_name|last_name|profession|date_of_birth\n"
PEOPLE_ONLY_BAD = 'id|first_name|last_name|profession|date_of_birth\n"p7"|"A"\n'
AUTOS = (
    '<?xml version="1.0"?>\n<automobiles>\n'
    "<automobile><person_id> p1 </person_id><license_plate>A&amp;1</license_plate><vin/>"
    "<color>red</color><color>blue</color><year>2015</year><model>x</model></automobile>\n"
    "<automobile><license_plate>B2</license_plate></automobile>\n"
    "<other><automobile><vin>nested</vin></automobile></other>\n"
    "</automobiles>\n"
)
AUTOS_EMPTY = '<?xml version="1.0"?>\n<automobiles/>\n'
AUTOS_CUT = "<automobiles><automobile><person_id>p1</person_id><lic"
TICKETS = (
    '{"speeding_tickets": [\n {"license_plate": "A\\u00261", "officer_id": 12, "ticket_time": "2022-01-01 00:00:00",'
    ' "school_zone_ind": true, "work_zone_ind": "Y", "extra": 1},\n {"officer_id": null}\n]}'
)
TICKETS_EMPTY = '{"speeding_tickets": []}'
TICKETS_CUT = '{"speeding_tickets": [{"license_plate": "A'

LANDING = [
    ("b1_people_1.csv", PEOPLE_OK),
    ("b1_people_2.csv", PEOPLE_REORDERED),
    ("b1_people_3.csv", PEOPLE_BAD),
    ("b1_people_4.csv", PEOPLE_HEADER_ONLY),
    ("b1_people_7.csv", PEOPLE_ONLY_BAD),
    ("b1_automobiles_1.xml", AUTOS),
    ("b1_automobiles_2.xml", AUTOS_EMPTY),
    ("b1_automobiles_3.xml", AUTOS_CUT),
    ("b1_speeding_tickets_1.json", TICKETS),
    ("b1_speeding_tickets_2.json", TICKETS_EMPTY),
    ("b1_speeding_tickets_3.json", TICKETS_CUT),
    ("._b1_people_5.csv", "junk"),
    ("b1_people_6.csv.bak", PEOPLE_OK),
    ("old/b1_speeding_tickets_4.json", TICKETS),
    ("b1_SPEEDING_TICKETS_5.JSON", TICKETS),
    ("README.txt", "hello"),
]


def landing_df(spark):
    return spark.createDataFrame(LANDING, "file_name string, body string")


def test_people_csv_rows_by_header_name(spark):
    parsed = people_csv.parse_people_files(select_landing(landing_df(spark), "people"))
    rows = {r["id"]: r for r in people_csv.people_rows(parsed).collect()}
    assert set(rows) == {"p1", "p2", "p3", "p5"}
    assert rows["p1"]["first_name"] == " Ada " and rows["p1"]["last_name"] == 'St"one'
    assert rows["p2"]["last_name"] is None and rows["p2"]["profession"] == "x|y" and rows["p2"]["date_of_birth"] is None
    assert rows["p3"]["date_of_birth"] == "1975-06-02" and rows["p3"]["profession"] == "Baker"
    assert rows["p5"]["first_name"] == "multi\nline"
    bad = people_csv.quarantined_rows(parsed).collect()
    assert sorted(r["source_file"] for r in bad) == ["b1_people_3.csv", "b1_people_3.csv", "b1_people_7.csv"]


def test_xml_records_first_occurrence_and_corrupt(spark):
    parsed = automobiles_xml.parse_automobile_files(select_landing(landing_df(spark), "automobiles"))
    corrupt = {r["source_file"]: r["status"] == "corrupt" for r in parsed.where("record_no = 0").collect()}
    assert corrupt == {"b1_automobiles_1.xml": False, "b1_automobiles_2.xml": False, "b1_automobiles_3.xml": True}
    rows = automobiles_xml.automobile_rows(parsed).collect()
    assert len(rows) == 2
    first = [r for r in rows if r["vin"] == ""][0]
    assert first["person_id"] == " p1 " and first["license_plate"] == "A&1" and first["color"] == "red"
    second = [r for r in rows if r["license_plate"] == "B2"][0]
    assert second["person_id"] is None and second["vin"] is None


def test_json_records_as_text(spark):
    parsed = tickets_json.parse_ticket_files(select_landing(landing_df(spark), "speeding_tickets"))
    corrupt = {r["source_file"]: r["status"] == "corrupt" for r in parsed.where("record_no = 0").collect()}
    assert corrupt == {
        "b1_speeding_tickets_1.json": False,
        "b1_speeding_tickets_2.json": False,
        "b1_speeding_tickets_3.json": True,
    }
    rows = tickets_json.ticket_rows(parsed).collect()
    assert len(rows) == 2
    r = [x for x in rows if x["license_plate"] == "A&1"][0]
    assert (r["officer_id"], r["school_zone_ind"], r["work_zone_ind"]) == ("12", "true", "Y")


def test_validate_landing_files(spark):
    status = {r["file_name"]: (r["entity"], r["status"], r["records"]) for r in validate_landing_files(landing_df(spark)).collect()}
    assert status["b1_people_1.csv"] == ("people", "ok", 2)
    assert status["b1_people_2.csv"] == ("people", "header_reordered", 1)
    assert status["b1_people_3.csv"] == ("people", "malformed_rows", 1)
    assert status["b1_people_4.csv"] == ("people", "empty", 0)
    assert status["b1_people_7.csv"] == ("people", "empty", 0)
    assert status["b1_automobiles_2.xml"] == ("automobiles", "empty", 0)
    assert status["b1_automobiles_3.xml"] == ("automobiles", "corrupt", 0)
    assert status["b1_speeding_tickets_2.json"] == ("speeding_tickets", "empty", 0)
    assert status["b1_speeding_tickets_3.json"] == ("speeding_tickets", "corrupt", 0)
    for skipped in ("._b1_people_5.csv", "b1_people_6.csv.bak", "old/b1_speeding_tickets_4.json",
                    "b1_SPEEDING_TICKETS_5.JSON", "README.txt"):
        assert status[skipped] == (None, "skipped", 0)


def test_refresh_bronze_report_and_rerun(spark):
    store = LakeStore(spark, work_root(spark, "test_refresh_bronze"))
    first = {r["entity"]: tuple(r)[1:] for r in pipeline.load_bronze(store, landing_df(spark)).collect()}
    assert first == {"people": (5, 4, 0, 3), "automobiles": (3, 2, 1, 0), "speeding_tickets": (3, 2, 1, 0)}
    pipeline.load_bronze(store, landing_df(spark))
    assert store.read("bronze", "people").count() == 4
    assert store.read("quarantine", "people").count() == 3
