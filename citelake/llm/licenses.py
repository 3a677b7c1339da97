"""License notices in documents, found by patience alignment with templates.

A text and a template are anchored on the words that each holds exactly once; the longest run of anchors
in the same order is kept, and the gaps between them are aligned the same way. Coverage is the share of
the template's words that get aligned; the words that identify a license, its name and version, must all be
among them. Long texts are first narrowed down: each distinctive template word
in the text implies where the notice would start, and only stretches that several words agree on are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

# Notices as authors write them, and the opening paragraphs of full licenses: name, text, and the phrases that tell
# the license from others.
TEMPLATES = (
    ("MIT", "Released under the MIT License.", "MIT"),
    ("BSD", "Released under the BSD License.", "BSD"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache", "2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "GNU General Public", "3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "GNU General Public", "2"),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "GNU General Public",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0.", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0.", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0.", "CC BY-NC-ND 4.0"),
    ("All-Rights-Reserved", "All rights reserved."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
)
WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
VERSION = re.compile(r"v?(\d+)(?:\.0)*")
#: Words that may stand inside an identifying phrase.
BETWEEN = {"license", "licence", "version", "v"}
COMMON = set("a above and any are as by for in is it of or that the this to under with you work".split())

FOUND = ArrayType(
    StructType(
        [
            StructField("license", StringType()),
            StructField("coverage", DoubleType()),
            StructField("first_char", IntegerType()),
            StructField("end_char", IntegerType()),
        ]
    )
)


def _rising(values: list[int]) -> list[int]:
    """The places of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        back[i] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
    out = []
    i = piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def patience_align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned (text place, template place) pairs of equal words, in order."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        both = [(place[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in place]
        anchors = [both[i] for i in _rising([i for i, _ in both])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(pairs)


def _word(word: str) -> str:
    """Lower case, and versions like 3, v3 and 3.0 alike."""
    word = word.lower()
    version = VERSION.fullmatch(word)
    return version[1] if version else word


@lru_cache
def _models(templates: tuple[tuple[str, ...], ...]) -> list[tuple[str, list[str], list[list[str]]]]:
    """Name, words and identifying phrases of each template."""
    split = lambda text: [_word(w) for w in WORD.findall(text)]
    return [(name, split(template), [split(p) for p in phrases]) for name, template, *phrases in templates]


def _identified(words: list[str], model: list[str], phrases: list[list[str]], pairs: list[tuple[int, int]]) -> bool:
    """Whether every phrase is aligned as a whole, without words in it that would name another license."""
    at = {j: i for i, j in pairs}
    for phrase in phrases:
        first = next(j for j in range(len(model)) if model[j : j + len(phrase)] == phrase)
        places = [at.get(j) for j in range(first, first + len(phrase))]
        if None in places or not BETWEEN.issuperset(words[i] for i in range(places[0], places[-1]) if i not in places):
            return False
    return True


def find_licenses(text: str, templates: tuple[tuple[str, ...], ...] = TEMPLATES, coverage: float = 0.8) -> list[tuple]:
    """(license, coverage, first_char, end_char) of every notice; of overlapping ones the best covered, then longest."""
    models = _models(templates)
    lower = text.lower()
    held = {w for w in {w for _, model, _ in models for w in model} if w in lower}
    # Only templates of which the text holds enough words anywhere can reach the coverage.
    models = [m for m in models if sum(w in held for w in m[1]) >= coverage * len(m[1]) and all(held.issuperset(p) for p in m[2])]
    if not models:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [_word(text[a:b]) for a, b in spans]
    wanted = {w for _, model, _ in models for w in model} - COMMON
    places = defaultdict(list)
    for i, word in enumerate(words):
        if word in wanted:
            places[word].append(i)
    hits = []
    for name, model, phrases in models:
        starts = sorted(i - j for j, w in enumerate(model) if w in places for i in places[w])
        slack = 2 + len(model) // 4
        needed = (len(set(model) - COMMON) + 2) // 3
        a = 0
        while a < len(starts):
            b = a + 1
            while b < len(starts) and starts[b] - starts[b - 1] <= 1 and starts[b] - starts[a] <= slack:
                b += 1
            if b - a >= needed:
                low = max(0, starts[a] - slack)
                near = words[low : max(0, starts[b - 1] + len(model) + slack)]
                pairs = patience_align(near, model)
                if pairs and len(pairs) >= coverage * len(model) and _identified(near, model, phrases, pairs):
                    hits.append((len(pairs) / len(model), len(pairs), low + pairs[0][0], low + pairs[-1][0], name))
            a = b
    taken, out = set(), []
    for share, _, first, last, name in sorted(hits, key=lambda h: (-h[0], -h[1], h[2], h[4])):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            out.append((name, share, spans[first][0], spans[last][1]))
    return sorted(out, key=lambda h: h[2])


@F.pandas_udf(FOUND)
def licenses_in(text: pd.Series) -> pd.Series:
    return text.map(lambda t: find_licenses(t) if t else [])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus licenses, the notices in each whole text; an empty list for texts without any, or null.

    Rows are scanned one by one. An input column named licenses is replaced.
    """
    return docs.withColumn("licenses", licenses_in(F.col(f"`{text}`")))
