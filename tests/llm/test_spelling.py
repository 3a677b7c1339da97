"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citelake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(words, least_length=5, least_count=3):
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= least_length).items() if c >= least_count}
    form, rows = {}, {}
    for word in n:
        near = sorted((w for w in n if one_edit(word, w)), key=lambda w: (-n[w], w))
        form[word] = near[0] if near and n[near[0]] >= 2 * n[word] else None
        rows[word] = len(near)
    result = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, n[word], rows[word], n.get(form[word])))
    return result


def made_up_words(seed, letters):
    draw = random.Random(seed)
    bases = ["".join(draw.choices(letters, k=draw.randint(4, 9))) for _ in range(60)]
    words = []
    for base in bases:
        for _ in range(12):
            word, at = base, draw.randrange(len(base))
            kind = draw.randrange(4)
            if kind < 3:
                word = base[:at] + ("", draw.choice(letters), draw.choice(letters) + base[at])[kind] + base[at + 1 :]
            words += [word] * draw.randint(1, 9)
    return words + ["x" * 3000] * 3 + ["x" * 3001] * 9 + [None, ""] * 5


@pytest.mark.parametrize("letters, cell_words", [("abc", 50_000), ("abcdeéèÿ÷", 40), ("ab", 7)])
def test_variants_match_all_pairs(spark, letters, cell_words):
    words = made_up_words(len(letters), letters)
    rows = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), cell_words=cell_words)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in rows.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(words)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs_fold_plain_capitals_only(spark):
    rows = spark.createDataFrame([("Été, ÉTÉ x1Y!",), (None,)], "text string").select(spelling.letter_runs(F.col("text")))
    assert [r[0] for r in rows.collect()] == [["Été", "ÉtÉ", "x", "y"], None]
