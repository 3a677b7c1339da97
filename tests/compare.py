"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("people", "automobiles", "speeding_tickets", "batch_files", "landing_files")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return ("num", round(float(v), 6))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return ("v", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = normalized(got), normalized(expected)
    if a != b:
        diff = [x for x in a if x not in b][:5]
        raise AssertionError(f"rows differ, e.g. {diff}")
