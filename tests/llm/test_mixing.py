"""Sampling to a mix whose large sources are not known beforehand; all rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from citelake.llm import mixing, queries

SCHEMA = "doc_id long, text string, lang string, source string"


def tokens_by_source(rows):
    found = Counter(r.source for r in rows)
    return {s: n / len(rows) for s, n in found.items()}


def test_any_source_above_the_cap_is_lowered_and_no_other_thinned(spark, tmp_path):
    langs = ["en"] * 55 + ["de"] * 17 + ["fr"] * 16 + ["es"] * 12
    topics = ["law"] * 3 + ["server"] * 2 + ["plain"] * 95
    # Half of the rows are from one source, the others from ten; src0 is one of the small ones.
    sources = ["other"] * 10 + [f"src{i}" for i in range(10)]
    rows = [(i, f"w {topics[i // 100 % 100]} w", langs[i % 100], sources[i // 10_000 % 20]) for i in range(200_000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    kept = queries.balanced_sample(spark, str(tmp_path)).collect()
    shares = tokens_by_source(kept)
    assert shares["other"] == pytest.approx(0.15, abs=0.01)
    assert all(shares[f"src{i}"] == pytest.approx(0.085, abs=0.005) for i in range(10))
    assert sum(r.source != "other" for r in kept) > 99_000


def test_sources_raised_by_other_targets_stay_within_the_cap(spark):
    # "b" is below the cap until "a" is lowered, and "c" until its language is raised.
    sizes = {"a": 400, "b": 140, "c": 100, **{f"s{i}": 40 for i in range(9)}}
    rows = [(i, "w w", "es" if s == "c" else "en", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(20 * n))]
    kept = mixing.sample_to_targets(spark.createDataFrame(rows, SCHEMA), {"lang": {"es": 0.14}}, caps={"source": 0.15}).collect()
    shares = tokens_by_source(kept)
    assert max(shares.values()) < 0.165
    assert shares["c"] == pytest.approx(0.14, abs=0.015)


def test_a_mix_within_the_caps_is_kept_whole(spark):
    docs = spark.createDataFrame([(i, "w", "en", f"s{i % 10}") for i in range(500)], SCHEMA)
    assert mixing.sample_to_targets(docs, {}, caps={"source": 0.15}).count() == 500
    assert mixing.sample_to_targets(docs.where("source = 's1'"), {}, caps={"source": 0.15}).count() == 50
    assert mixing.sample_to_targets(docs.limit(0), {}, caps={"source": 0.15}).count() == 0
