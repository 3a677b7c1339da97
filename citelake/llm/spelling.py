"""Spelling variants: words of a corpus that differ by one letter, each led back to its commonest form.

A word is a point whose coordinates count its letters. One edit moves the point by a distance (L1) of at
most two: a replaced letter lowers one count and raises another, an inserted or deleted one changes a
single count. So near words of one length are found by a range search in a k-d tree of that length's
words, which skips every box that lies too far away; the order of letters then decides.

The upper levels of the trees, fitted to a sample, deal the words to tasks: each word is stored in one
cell and searched for in the few cells that its range touches. Each task grows the rest of its cell's tree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelake.scratch import Scratch

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIMENSIONS = 32  # a-z, and six for all other letters
CELL_WORDS = 50_000
SAMPLE_PER_CELL = 64
LEAF_WORDS = 32
PAIRS_AT_ONCE = 1 << 20

# The search runs in Python workers, which may not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_words(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct words and their occurrences: word, n."""
    counted = words.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


class Range(NamedTuple):
    """How many letters more and fewer a near word may have, given how much longer it is."""

    more: int
    fewer: int


RANGES = {-1: Range(0, 1), 0: Range(1, 1), 1: Range(1, 0)}


class Node(NamedTuple):
    """A box of letter counts: a leaf with its number or the rows in it, or two halves."""

    low: np.ndarray
    high: np.ndarray
    leaf: int | np.ndarray
    halves: tuple[Node, Node] | None = None


def letter_codes(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row holds each letter; letters outside a-z share six places."""
    place = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6)
    flat = np.arange(len(codes))[:, None] * DIMENSIONS + place
    return np.bincount(flat.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter whose count divides the rows most evenly, and the largest count of its lower half."""
    best, where = 0, None
    for letter in np.flatnonzero(np.ptp(counts, axis=0)):
        column = counts[:, letter]
        middle = int(np.partition(column, (len(column) - 1) // 2)[(len(column) - 1) // 2])
        for cut in (middle - 1, middle):
            smaller = int((column <= cut).sum())
            if min(smaller, len(column) - smaller) > best:
                best, where = min(smaller, len(column) - smaller), (int(letter), cut)
    return where


def grow_tree(counts: np.ndarray, leaf_size: int) -> Node:
    """A k-d tree of the rows of ``counts`` with tight boxes; leaves hold row numbers."""

    def grow(rows: np.ndarray) -> Node:
        own = counts[rows]
        cut = _split(own) if len(rows) > leaf_size else None
        low, high = own.min(axis=0), own.max(axis=0)
        if cut is None:
            return Node(low, high, rows)
        below = own[:, cut[0]] <= cut[1]
        return Node(low, high, rows, (grow(rows[below]), grow(rows[~below])))

    return grow(np.arange(len(counts)))


def grow_cells(sample: np.ndarray, per_cell: int) -> Node:
    """A tree whose numbered leaves divide all possible words, of which ``sample`` shows some."""
    numbers = iter(range(1 << 30))

    def grow(own: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        cut = _split(own) if len(own) > per_cell else None
        if cut is None:
            return Node(low, high, next(numbers))
        letter, value = cut
        below, upto, above = own[:, letter] <= value, high.copy(), low.copy()
        upto[letter], above[letter] = value, value + 1
        return Node(low, high, -1, (grow(own[below], low, upto), grow(own[~below], above, high)))

    return grow(sample, np.zeros(DIMENSIONS, np.int32), np.full(DIMENSIONS, np.iinfo(np.int32).max, np.int32))


def search(tree: Node, counts: np.ndarray, reach: Range) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves whose boxes lie within reach of rows of ``counts``, each with those rows' numbers."""
    waiting = [(tree, np.arange(len(counts)))]
    while waiting:
        node, rows = waiting.pop()
        own = counts[rows]
        more = np.maximum(node.low - own, 0).sum(axis=1)
        fewer = np.maximum(own - node.high, 0).sum(axis=1)
        rows = rows[(more <= reach.more) & (fewer <= reach.fewer)]
        if len(rows) and node.halves:
            waiting += [(half, rows) for half in node.halves]
        elif len(rows):
            yield node, rows


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words in each row differ by exactly one replaced letter, or by one that ``other`` has besides."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(one == other[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((one == other[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= one.shape[1]


def _cells_of(counted: DataFrame, cell_words: int) -> dict[int, Node]:
    """For each length of words, the cells that its words are dealt to.

    The driver gets one row per length, and of lengths with several cells about 64 words per cell.
    """
    sizes = {r["length"]: r["count"] for r in counted.groupBy(F.length("word").alias("length")).count().collect()}
    large = [length for length, size in sizes.items() if size > cell_words]
    chosen = F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(max(1, cell_words // SAMPLE_PER_CELL))) == 0)
    samples: dict[int, list[str]] = {length: [] for length in sizes}
    for (word,) in counted.where(chosen).select("word").collect() if large else []:
        samples[len(word)].append(word)
    per_cell = min(SAMPLE_PER_CELL, cell_words)
    return {length: grow_cells(letter_counts(letter_codes(pa.array(words, pa.string()), length)), per_cell) for length, words in samples.items()}


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _deal(cells: dict[int, Node]):
    """Each word to the cell that stores it, and to the others that its range touches."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch.column(0)):
                counts = letter_counts(letter_codes(batch.column(0).take(pa.array(rows)), length))
                home = np.empty(len(rows), np.int64)
                for cell, own in search(cells[length], counts, Range(0, 0)):
                    home[own] = cell.leaf
                for longer, reach in RANGES.items():
                    for cell, own in search(cells[length + longer], counts, reach) if length + longer in cells else ():
                        stored = home[own] == cell.leaf if longer == 0 else np.zeros(len(own), bool)
                        sent = batch.take(pa.array(rows[own]))
                        target = [np.full(len(own), x, np.int32) for x in (length + longer, cell.leaf)]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, target), pa.array(stored), *sent.columns], names=["length", "cell", "stored", "word", "n"])

    return deal


def _near_words(table: pa.Table) -> pa.Table:
    """For the words sent to one cell: how many near ones it stores, and the commonest of them."""
    table = table.combine_chunks()
    # The best form comes first: the most frequent one, and of equals the first in code-point order.
    stored = table.filter(table["stored"]).sort_by([("n", "descending"), ("word", "ascending")])
    results = []
    if stored.num_rows:
        length = stored["length"][0].as_py()
        codes = letter_codes(stored["word"].combine_chunks(), length)
        tree = grow_tree(letter_counts(codes), LEAF_WORDS)
    for own_length, rows in _by_length(table["word"].combine_chunks()):
        asked = table.take(pa.array(rows))
        near, best = np.zeros(len(rows), np.int64), np.full(len(rows), stored.num_rows)
        if stored.num_rows:
            own = letter_codes(asked["word"].combine_chunks(), own_length)
            for leaf, some in search(tree, letter_counts(own), RANGES[length - own_length]):
                step = max(1, PAIRS_AT_ONCE // (len(leaf.leaf) * length))
                for i in range(0, len(some), step):
                    part = some[i : i + step]
                    pairs = np.repeat(part, len(leaf.leaf)), np.tile(leaf.leaf, len(part))
                    one, other = own[pairs[0]], codes[pairs[1]]
                    hit = one_edit_apart(one, other) if own_length <= length else one_edit_apart(other, one)
                    hit = hit.reshape(len(part), -1)
                    near[part] += hit.sum(axis=1)
                    best[part] = np.minimum(best[part], np.where(hit, leaf.leaf, stored.num_rows).min(axis=1))
        form = pa.array(best, mask=best == stored.num_rows)
        found = asked.select(["word", "n"]).append_column("n_near", pa.array(near))
        found = found.append_column("form", stored["word"].take(form)).append_column("form_n", stored["n"].take(form))
        results.append(found.filter(pc.or_(asked["stored"], pc.greater(found["n_near"], 0))))
    return pa.concat_tables(results)


def near_words(counted: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``counted`` (word, n; distinct words) plus n_near, the number of words one edit away, and the commonest of them.

    Ties between the commonest go to the first in code-point order. Without near words form and form_n are null.
    """
    dealt = counted.select("word", F.col("n").cast("long").alias("n")).mapInArrow(
        _deal(_cells_of(counted, cell_words)), "length int, cell int, stored boolean, word string, n long"
    )
    found = dealt.groupBy("length", "cell").applyInArrow(_near_words, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("below"), "form")))
    return (
        found.groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.below")).alias("form_n"))
    )


def _last_forms(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """For each word with a form, where following the forms ends: word, root. Each round doubles the steps taken."""
    links, moved = scratch.save(variants.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "links"), 1
    while moved:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links, seen = scratch.save_observed(stepped, "links", {"moved": F.count_if("moved")})
        moved = seen["moved"]
    return links.select("word", "root")


def group_variants(
    words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3, dominance: int = 2, cell_words: int = CELL_WORDS
) -> DataFrame:
    """Group the words of a corpus, one row per occurrence, by the form they are variants of.

    Returns word, form, root, n, n_near and form_n for every word of at least ``least_length`` letters that
    occurs ``least_count`` times. Its form is its most frequent near word (ties: first in code-point order), if
    that one is ``dominance`` times as frequent; root is where the forms lead to, or the word itself. Counts at
    least double from form to form, so there are no circles. Null and empty words are left out; other columns
    are ignored.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counted = scratch.save(count_words(words, word, max(1, least_length), least_count), "words")
    is_form = F.col("form_n") >= dominance * F.col("n")
    found = near_words(counted, cell_words).withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))})
    found = scratch.save(found, "near")
    return found.join(_last_forms(found, scratch), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text as an array, with A-Z in lower case; null for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
