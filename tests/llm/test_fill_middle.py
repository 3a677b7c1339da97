"""Fill-in-the-middle texts against a plain version, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citelake.llm import fill_middle

# Made-up texts: nulls, blanks, a marker, many lines, one very long line and repeated ids.
ROWS = [
    (1, "one\ntwo\nthree\n", "x"),
    (2, "no line end", None),
    (3, "\n\n\n", "x"),
    (4, "", "x"),
    (5, None, "x"),
    (6, "holds a <M> marker\nso it stays", "x"),
    (7, "été\n漢字\r\n𠮷 x\n<P", "x"),
    (8, "a\n" * 100_000, "x"),
    (9, "long " * 50_000 + "\nend", "x"),
    (10, "ends with <", "x"),
    (None, "no\nkey\n", "x"),
    (1, "same\nkey\nother\ntext", "x"),
    (1, "same\nkey\nother\ntext", "x"),
]
SCHEMA = "doc_id long, text string, form string"


def plain_version(key, text, percent, percent_suffix_first):
    """Units by regular expression and slices of the list of units."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < percent_suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 0), (100, 100)])
def test_texts_match_a_plain_version(spark, percent, suffix_first):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    result = fill_middle.fill_in_middle(docs, percent=percent, percent_suffix_first=suffix_first)
    assert result.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "fim_text"]
    result = result.withColumn("restored", fill_middle.original_text(F.col("fim_text"), F.col("form")))
    rows = result.collect()
    want = sorted(plain_version(key, text, percent, suffix_first) for key, text, _ in ROWS)
    assert sorted(tuple(r[2:7]) for r in rows) == want
    assert all(r.restored == (r.text or "") for r in rows)


def test_no_rows_and_other_units(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for unit in ("word", "character"):
        rows = fill_middle.fill_in_middle(docs, unit=unit)
        wrong = rows.where(fill_middle.original_text(F.col("fim_text"), F.col("form")) != F.coalesce("text", F.lit("")))
        assert wrong.count() == 0


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**31), st.sampled_from([0.0001, 0.02, 0.3, 0.999]))
def test_positions_are_selected_from_every_kind_of_container(seed, density):
    rng = np.random.default_rng(seed)
    positions = np.flatnonzero(rng.random(200_000) < density)
    chosen = fill_middle.PositionSet(positions)
    assert len(chosen) == len(positions)
    for rank in rng.integers(0, max(1, len(positions)), 20) if len(positions) else []:
        assert chosen.select(int(rank)) == positions[rank]


def test_containers_take_the_smallest_form():
    kinds = {type(fill_middle._container(np.arange(0, n, step, dtype=np.uint16))) for n, step in ((60_000, 1), (60_000, 2), (60_000, 99))}
    assert kinds == {fill_middle.RunContainer, fill_middle.BitmapContainer, fill_middle.ArrayContainer}
