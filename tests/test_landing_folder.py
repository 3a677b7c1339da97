"""Reading batch files from a landing folder on storage, loose and zipped.

The folder and its files are made up for the test.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from citelake.plans import pipeline
from citelake.plans.store import LakeStore
from citelake.sources import tickets_json
from citelake.sources.landing import read_landing_folder, read_zip_archives, unpack_archives

TICKETS = '{"speeding_tickets": [{"license_plate": "A1", "officer_id": "7"}]}'
PEOPLE = 'id|first_name|last_name|profession|date_of_birth\n"1"|"A"|"B"|"C"|"1990-01-01"\n'


def _landing_folder() -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    files = {
        "b1_speeding_tickets_1.json": TICKETS,
        "b1_people_1.csv": PEOPLE,
        "b1_SPEEDING_TICKETS_2.JSON": TICKETS,
        "b1_people_2.csv.bak": PEOPLE,
        "old/b1_speeding_tickets_3.json": TICKETS,
        "._b1_speeding_tickets_4.json": TICKETS,
    }
    for name, body in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
    with zipfile.ZipFile(os.path.join(folder, "drop_1.zip"), "w") as zf:
        zf.writestr("b2_speeding_tickets_1.json", TICKETS)
        zf.writestr("b2_people_1.csv", PEOPLE)
        zf.writestr("old/b2_speeding_tickets_2.json", TICKETS)
        zf.writestr("README.txt", "notes")
    return folder


def test_read_landing_folder_selects_top_level_entity_files(spark):
    folder = _landing_folder()
    names = sorted(r["file_name"] for r in read_landing_folder(spark, folder, "speeding_tickets").collect())
    assert names == ["b1_speeding_tickets_1.json"]
    people = read_landing_folder(spark, folder, "people").collect()
    assert [r["file_name"] for r in people] == ["b1_people_1.csv"] and people[0]["body"] == PEOPLE


def test_zip_members_feed_the_same_parsers(spark):
    folder = _landing_folder()
    members = read_zip_archives(spark, folder)
    got = sorted((r["archive"], r["file_name"]) for r in members.collect())
    assert got == [("drop_1.zip", "b2_people_1.csv"), ("drop_1.zip", "b2_speeding_tickets_1.json")]
    tickets = tickets_json.ticket_rows(tickets_json.parse_ticket_files(read_zip_archives(spark, folder, "speeding_tickets")))
    assert [(r["license_plate"], r["source_file"]) for r in tickets.collect()] == [("A1", "b2_speeding_tickets_1.json")]


def test_no_matching_files_gives_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="landing-empty-")
    assert read_landing_folder(spark, folder, "people").count() == 0
    assert read_zip_archives(spark, folder).count() == 0
    assert tickets_json.ticket_rows(tickets_json.parse_ticket_files(read_landing_folder(spark, folder, "speeding_tickets"))).count() == 0


def _zip(members: dict, method: int) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", method) as zf:
        for name, body in members.items():
            zf.writestr(name, body)
    return content.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_a_damaged_member_does_not_stop_the_others(spark, method):
    names = [f"citation_data/a_speeding_tickets_{i}.json" for i in range(2)]
    good = _zip({name: TICKETS * 50 for name in names}, method)
    first = zipfile.ZipFile(io.BytesIO(good)).infolist()[0]
    start = first.header_offset + 30 + len(first.filename)
    damaged = bytearray(good)
    for i in range(start + 12, start + first.compress_size - 4):  # bytes overwritten for the test
        damaged[i] ^= 0x5A
    archives = spark.createDataFrame([("good.zip", good), ("bad.zip", bytes(damaged)), ("no.zip", b"PK")], "archive string, content binary")
    rows = {(r.archive, r.member): (r.problem, r.body) for r in unpack_archives(archives).collect()}
    assert rows == {
        ("good.zip", names[0]): (None, TICKETS * 50),
        ("good.zip", names[1]): (None, TICKETS * 50),
        ("bad.zip", names[0]): ("corrupt", None),
        ("bad.zip", names[1]): (None, TICKETS * 50),
        ("no.zip", None): ("corrupt", None),
    }


def test_members_of_one_archive_are_unpacked_by_several_tasks(spark):
    content = _zip({f"citation_data/a_people_{i}.csv": PEOPLE for i in range(40)}, zipfile.ZIP_DEFLATED)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        members = unpack_archives(spark.createDataFrame([("a.zip", content)], "archive string, content binary"))
        assert members.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_folder_gives_the_same_answers_loose_or_zipped(spark, tmp_path):
    people = 'id|first_name|last_name|profession|date_of_birth\n7|A|B|Police Officer|\n8|C|D|Baker|\n'
    cars = "<automobiles><automobile><person_id>8</person_id><license_plate>A1</license_plate></automobile></automobiles>"
    files = {"x_people_1.csv": people, "x_automobiles_1.xml": cars, "x_speeding_tickets_1.json": TICKETS}
    loose, zipped = tmp_path / "loose", tmp_path / "zipped"
    loose.mkdir(), zipped.mkdir()
    for name, body in files.items():
        (loose / name).write_text(body)
    (loose / "y_people_1.csv").write_bytes(b"\xff\xfe no text")
    (loose / "y_speeding_tickets_1.json").write_text("[{")
    (loose / "broken.zip").write_bytes(b"PK")
    (zipped / "x.zip").write_bytes(_zip({f"citation_data/{name}": body for name, body in files.items()}, zipfile.ZIP_DEFLATED))
    want = [(1, 1, "7", "A B", 1), (2, 1, None, None, 1), (3, 1, "8", "C D", 30)]
    for folder in (loose, zipped, loose):
        store = LakeStore(spark, str(tmp_path / f"lake-{folder.name}"))
        assert sorted(tuple(r) for r in pipeline.load_folder(store, str(folder)).collect()) == want
    assert [r.source_file for r in store.read("quarantine", "files").collect()] == ["y_speeding_tickets_1.json"]
