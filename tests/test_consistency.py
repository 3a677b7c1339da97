"""Whole-table checks at sf0.01 for jobs without reference SQL: brute force and batch/stream twins."""

from __future__ import annotations

import unicodedata

import pandas as pd

from citelake import jobs
from citelake.operators import gold
from citelake.sources import inference, tables
from citelake.streaming import jobs as stream_jobs


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _key(s: str) -> bytes:
    return s.encode("utf-8")


def test_owner_plate_components_brute_force(spark, sf001):
    autos = jobs.silver_automobiles(spark, sf001).select("person_id", "license_plate").collect()
    roots = _components([("p:" + a, "v:" + b) for a, b in autos])
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    want = {}
    for node, root in roots.items():
        if node.startswith("p:"):
            group = members[root]
            smallest = min((n[2:] for n in group if n.startswith("p:")), key=_key)
            want[node[2:]] = (smallest, sum(n.startswith("p:") for n in group), sum(n.startswith("v:") for n in group))
    got = {r["person_id"]: (r["component"], r["people"], r["plates"]) for r in jobs.owner_plate_components(spark, sf001).collect()}
    assert got == want


def test_person_identity_clusters_brute_force(spark, sf001):
    rows = jobs.silver_people(spark, sf001).select("id", "full_name", "date_of_birth").collect()
    edges = []
    for r in rows:
        key = unicodedata.normalize("NFC", r["full_name"]).strip(" ").upper()
        if key and r["date_of_birth"] is not None:
            edges.append(("i:" + r["id"], "k:" + key + "|" + r["date_of_birth"].isoformat()))
        else:
            edges.append(("i:" + r["id"], "i:" + r["id"]))
    roots = _components(edges)
    ids_of = {}
    for node, root in roots.items():
        if node.startswith("i:"):
            ids_of.setdefault(root, []).append(node[2:])
    records = pd.Series([r["id"] for r in rows]).value_counts().to_dict()
    want = {}
    for root, ids in ids_of.items():
        cluster = min(ids, key=_key)
        for i in ids:
            want[i] = (cluster, len(ids), sum(records[j] for j in ids))
    got = {r["id"]: (r["cluster"], r["ids"], r["records"]) for r in jobs.person_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_upsert_silver_people_matches_rule(spark, sf001):
    listing = tables.read_batch_files(spark, sf001).toPandas()
    arrived = dict(zip(listing["file_name"], listing["arrived_at"]))
    landed = jobs.ingest_bronze_people(spark, sf001).toPandas()
    current = tables.read_people(spark, sf001).toPandas()
    cand = pd.concat([current, landed], ignore_index=True)
    cand = cand[cand["id"].notna()].copy()
    cand["arrived_at"] = cand["source_file"].map(arrived)

    def order_key(r):
        def part(v):
            return (0, b"") if v is None or (isinstance(v, float) and pd.isna(v)) else (1, str(v).encode())

        return (part(r["arrived_at"].isoformat() if not pd.isna(r["arrived_at"]) else None),
                part(r["profession"]), part(r["last_name"]), part(r["first_name"]), part(r["date_of_birth"]),
                part(r["source_file"]))

    best = {}
    for _, r in cand.iterrows():
        if r["id"] not in best or order_key(r) > order_key(best[r["id"]]):
            best[r["id"]] = r
    got = {r["id"]: r for r in jobs.upsert_silver_people(spark, sf001).collect()}
    assert set(got) == set(best)
    for i, r in best.items():
        g = got[i]
        assert g["source_file"] == r["source_file"]
        assert g["last_name"] == (None if pd.isna(r["last_name"]) else str(r["last_name"]).strip(" "))


def test_refresh_reports_match_counts(spark, sf001):
    audit = {(r["layer"], r["table_name"]): (r["row_count"], r["officer_count"]) for r in jobs.layer_audit(spark, sf001).collect()}
    silver_report = {r["table_name"]: r for r in jobs.refresh_silver(spark, sf001).collect()}
    for name, r in silver_report.items():
        assert r["rows_in"] == audit[("bronze", name)][0]
        assert r["rows"] == audit[("silver", name)][0]
    assert silver_report["people"]["officer_count"] == audit[("silver", "people")][1]
    gold_report = {r["table_name"]: r["rows"] for r in jobs.refresh_gold(spark, sf001).collect()}
    for name, rows in gold_report.items():
        assert rows == audit[("gold", name)][0]
    roundtrip = jobs.overwrite_roundtrip(spark, sf001)
    cols = ["ticket_year", "ticket_month_str", "ticket_count"]
    assert roundtrip.dtypes == jobs.monthly_ticket_counts(spark, sf001).dtypes
    assert _multiset(roundtrip, cols) == _multiset(jobs.monthly_ticket_counts(spark, sf001), cols)


def _multiset(df, cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_streams_equal_their_batch_twins(spark, sf001):
    cols = ["person_id", "full_name", "tickets", "total_fees_paid"]
    owners = gold.owner_fees(*jobs._owner_inputs(spark, sf001))
    assert _multiset(stream_jobs.stream_owner_fees(spark, sf001), cols) == _multiset(owners, cols)
    cols = ["officer_id", "full_name", "tickets_issued"]
    assert _multiset(stream_jobs.stream_officer_counts(spark, sf001), cols) == _multiset(
        jobs.officer_ticket_counts(spark, sf001), cols)
    cols = list(tables.BRONZE_SCHEMAS["speeding_tickets"].fieldNames())
    assert _multiset(stream_jobs.stream_ingest_tickets(spark, sf001), cols) == _multiset(
        jobs.ingest_bronze_tickets(spark, sf001), cols)
    cols = list(tables.TICKET_COLUMNS)
    assert _multiset(stream_jobs.stream_dedup_tickets(spark, sf001), cols) == _multiset(
        tables.read_tickets(spark, sf001).select(*cols).distinct(), cols)


def test_type_inference_small(spark):
    df = spark.createDataFrame(
        [("1", "true", "2020-01-01", "1.5", "x", None), ("-20", "FALSE", "2021-12-31", "2", "3", None)],
        "a string, b string, c string, d string, e string, f string",
    )
    types = {r["column_name"]: r["inferred_type"] for r in inference.infer_types(df, df.columns).collect()}
    assert types == {"a": "int", "b": "boolean", "c": "date", "d": "double", "e": "string", "f": "string"}
    typed = inference.apply_types(df, types).first()
    assert typed["a"] == 1 and typed["b"] is True and typed["d"] == 1.5
