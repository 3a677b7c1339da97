"""Exact round trips: records written in each batch format and parsed back unchanged.

Hypothesis generates the records, including quotes, separators, line breaks,
surrounding spaces and letters outside ASCII; all values are made up.
"""

from __future__ import annotations

import csv
import io
import json
from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citelake.sources import automobiles_xml, people_csv, tickets_json
from citelake.sources.tables import AUTOMOBILE_COLUMNS, PEOPLE_COLUMNS, TICKET_COLUMNS

TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\x00") | st.sampled_from(
        ['"', "|", "\n", "\r", " ", "\t", "<", "&", "\u00e9", "\u0301", "\u5b57"]
    ),
    max_size=12,
)
VALUE = st.one_of(st.none(), TEXT)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _csv_body(records, header, line_end):
    out = io.StringIO()
    writer = csv.writer(out, delimiter="|", quotechar='"', quoting=csv.QUOTE_ALL, lineterminator=line_end)
    out.write("|".join(header) + line_end)
    for rec in records:
        out.write("|".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in rec) + line_end)
    return out.getvalue()


@SETTINGS
@given(
    records=st.lists(st.tuples(*[VALUE] * len(PEOPLE_COLUMNS)), max_size=6),
    order=st.permutations(list(range(len(PEOPLE_COLUMNS)))),
    crlf=st.booleans(),
)
def test_people_csv_round_trip(spark, records, order, crlf):
    header = [PEOPLE_COLUMNS[i] for i in order]
    shuffled = [tuple(rec[i] for i in order) for rec in records]
    body = _csv_body(shuffled, header, "\r\n" if crlf else "\n")
    parsed = people_csv.parse_people_body("f.csv", body)
    rows = [r for r in parsed if r[2] == "ok"]
    got = [tuple(r[6:]) for r in rows]
    want = [tuple(None if v in (None, "") else v for v in rec) for rec in records]
    assert got == want
    assert not [r for r in parsed if r[2] == "malformed"]


@SETTINGS
@given(records=st.lists(st.tuples(*[VALUE] * len(TICKET_COLUMNS)), max_size=5))
def test_ticket_json_round_trip(spark, records):
    body = json.dumps({"speeding_tickets": [dict(zip(TICKET_COLUMNS, rec)) for rec in records]}, indent=2)
    files = spark.createDataFrame([("x_speeding_tickets_1.json", body)], "file_name string, body string")
    got = [tuple(r[c] for c in TICKET_COLUMNS) for r in tickets_json.ticket_rows(tickets_json.parse_ticket_files(files)).collect()]
    assert got == [tuple(rec) for rec in records]


XML_TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\x00\r") | st.sampled_from(
        ["<", "&", ">", '"', " ", "é", "字"]
    ),
    max_size=12,
)


@SETTINGS
@given(records=st.lists(st.tuples(*[st.one_of(st.none(), XML_TEXT)] * len(AUTOMOBILE_COLUMNS)), max_size=5))
def test_automobile_xml_round_trip(spark, records):
    parts = ["<automobiles>"]
    for rec in records:
        fields = "".join(f"<{c}>{escape(v)}</{c}>" for c, v in zip(AUTOMOBILE_COLUMNS, rec) if v is not None)
        parts.append(f"<automobile>{fields}</automobile>")
    parts.append("</automobiles>")
    files = spark.createDataFrame([("x_automobiles_1.xml", "\n".join(parts))], "file_name string, body string")
    got = [
        tuple(r[c] for c in AUTOMOBILE_COLUMNS)
        for r in automobiles_xml.automobile_rows(automobiles_xml.parse_automobile_files(files)).collect()
    ]
    assert got == [tuple(rec) for rec in records]
