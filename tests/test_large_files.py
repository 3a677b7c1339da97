"""Large batch files cut into pieces that several tasks parse. All bodies are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from citelake.sources import automobiles_xml, bodies, people_csv, tickets_json

HEADER = "id|first_name|last_name|profession|date_of_birth\n"
CSV_RECORDS = ['1|a|b|c|d\n', '2|"x\ny"|b|"|"|d\r\n', '3|"say ""hi""\n"|b|c|d\n', "4|short\n", '5|"a"x|b|c|d\n', "\n", "6|a\rb|é|c|d\n", '7|a"b|c|d|e\n']
JSON_RECORDS = ['{"license_plate": "A", "officer_id": 1.50}', '{"license_plate": "],}{[é"}', "5", '{"officer_id": [1, {"a": "b"}]}', "null"]
XML_RECORDS = ["<automobile><vin>é</vin></automobile>", "<automobile/>", "<!-- <automobile> --> ", "<other><automobile/></other>",
               "<automobile>\n<color>a&amp;b</color><color>c</color></automobile>", "<automobile><year><![CDATA[</automobile>]]></year></automobile>"]


def csv_body(draw):
    end = draw.choice(["", "", '8|"never closed|b\n9|a|b|c|d\n'])
    return draw.choice(["", "﻿", "\n"]) + HEADER + "".join(draw.choices(CSV_RECORDS, k=draw.randrange(40))) + end


def json_body(draw):
    arrays = [", ".join(draw.choices(JSON_RECORDS, k=draw.randrange(20))) for _ in range(draw.randrange(1, 3))]
    return draw.choice(["", "﻿ "]) + '{"n": [1], ' + ', "m": {}, '.join(f'"speeding_tickets": [{a}]' for a in arrays) + draw.choice(["}", "} ", "", "}}"])


def xml_body(draw):
    prolog = draw.choice(["", '<?xml version="1.0" encoding="ISO-8859-1"?><!-- é -->', '<!DOCTYPE automobiles [<!ENTITY e "<automobile/>">]>'])
    entity = "&e;" if "ENTITY" in prolog else ""
    return prolog + "<automobiles a='1'>" + entity + "".join(draw.choices(XML_RECORDS, k=draw.randrange(30))) + draw.choice(["</automobiles>\n", "</automobiles>", ""])


FORMATS = {
    "people": (csv_body, people_csv.READERS["people"], people_csv.parse_people_files),
    "automobiles": (xml_body, automobiles_xml.READERS["automobiles"], automobiles_xml.parse_automobile_files),
    "speeding_tickets": (json_body, tickets_json.READERS["speeding_tickets"], tickets_json.parse_ticket_files),
}


@pytest.mark.parametrize("entity", FORMATS)
def test_pieces_hold_the_rows_of_the_whole(entity):
    make, kind, _ = FORMATS[entity]
    draw, cut = random.Random(7), 0
    for _ in range(400):
        body, size = make(draw), draw.choice([1, 30, 200])
        pieces = list(kind.cut(body, size))
        cut += len(pieces) > 1
        rows = [(r[1] + before, *r[2:]) for before, piece in pieces for r in kind.read("f", piece) if not (before and r[2] == bodies.FILE)]
        assert rows == [r[1:] for r in kind.read("f", body)], (body, size)
    assert cut > 100


BODIES = {
    "people": HEADER + "".join(CSV_RECORDS) * 5,
    "automobiles": "<automobiles>" + "".join(XML_RECORDS) * 5 + "</automobiles>",
    "speeding_tickets": '{"speeding_tickets": [' + ", ".join(JSON_RECORDS * 5) + "]}",
}


@pytest.mark.parametrize("entity", FORMATS)
def test_one_file_is_parsed_by_many_tasks(spark, entity):
    parse = FORMATS[entity][2]
    files = spark.createDataFrame([("f", BODIES[entity]), ("empty", ""), ("null", None)], "file_name string, body string")
    order = ["source_file", "record_no", "status"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the pieces are too small to keep apart
    try:
        whole, cut = parse(files), parse(files, piece_chars=40)
        assert cut.orderBy(*order).collect() == whole.orderBy(*order).collect()
        assert cut.where("source_file = 'f'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
