"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

MinHash values, grouped into bands, propose pairs: two documents that agree in a whole band are
candidates. Band and row counts follow from the wanted recall at the threshold. Candidates are not
listed as pairs. Each band value links its documents to the smallest of them, connected components
turn these links into candidate groups, and only there are full n-gram sets compared, tile by tile:
a group of thousands is cut into parts, and every two parts meet in a task of their own. A tile
returns one row per document (how many others it matches, and one of them), never its pairs.
Documents with equal sets are compared once, weighted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.llm import packed
from citelake.operators.graph import connected_components, with_group_totals
from citelake.scratch import Scratch

PART = 512
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """(bands, rows): the most rows per band that still find a pair at the threshold with this recall."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes, ascending, and the offsets between texts.

    A text of fewer words than ``n`` has one n-gram, all its words; a text without words has none.
    """
    words = packed.find_words(texts)
    hashes = packed.hash_words(words)
    counts = np.diff(words.first)
    grams, at = packed.hash_windows(hashes, words.first, n)
    owner = np.repeat(np.arange(len(texts)), counts)[at]
    for size in range(1, n):
        brief = np.flatnonzero(counts == size)
        if len(brief):
            rows = hashes[words.first[brief][:, None] + np.arange(size)]
            bounds = np.arange(len(brief) + 1) * size
            grams = np.r_[grams, packed.hash_windows(rows.ravel(), bounds, size)[0]]
            owner = np.r_[owner, brief]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def _sign(n: int, bands: int, rows: int):
    """Per document: size and fingerprint of its n-gram set, and one value for each band."""
    seeds = packed.splitmix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(packed.BASE))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                grams, bounds = ngram_sets(packed.unpack_column(batch.column("text"), row), n)
                full = np.flatnonzero(np.diff(bounds))
                starts = bounds[:-1][full]
                values = np.zeros((len(full), bands), np.uint64)
                work = np.empty_like(grams)
                for i in range(bands * rows if len(full) else 0):
                    np.bitwise_xor(grams, seeds[2 * i], out=work)
                    np.multiply(work, seeds[2 * i + 1] | np.uint64(1), out=work)
                    band = values[:, i // rows]
                    band[:] = packed.splitmix(band + np.uint64(i + 1)) ^ np.minimum.reduceat(work, starts)
                sums = [np.add.reduceat(g, starts) if len(full) else grams for g in (grams, packed.splitmix(grams + np.uint64(1)))]
                # Every document gets a row; those without words have no fingerprint and no bands.
                some = np.diff(bounds) > 0
                marks = [np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)]
                marks[0][full], marks[1][full] = (x.view(np.int64) for x in sums)
                ends = np.r_[0, np.cumsum(some)].astype(np.int32) * bands
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array(np.full(len(some), batch.column("block")[row].as_py())),
                        "place": pa.array(np.arange(len(some), dtype=np.int32)),
                        "key": packed.unpack_column(batch.column("key"), row),
                        "print1": pa.array(marks[0], mask=~some),
                        "print2": pa.array(marks[1], mask=~some),
                        "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel().view(np.int64))),
                    }
                )

    return sign


def _fetch_sets(n: int):
    """The n-gram sets of the wanted documents of each block."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                wanted = packed.unpack_column(batch.column("wanted"), row)
                place, node, label, parts, copies = wanted.flatten()
                texts = packed.unpack_column(batch.column("text"), row).take(place)
                grams, bounds = ngram_sets(texts, n)
                sets = [grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [node, label, parts, copies, pa.array(sets, pa.binary())], names=["node", "label", "parts", "copies", "grams"]
                )

    return fetch


def matching(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets reach the Jaccard threshold with which, as a square matrix without its diagonal."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1  # an n-gram of one set only adds to no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        holds = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.float64)
    match = common + 1e-9 * union >= threshold * union
    np.fill_diagonal(match, False)
    return match


def components(match: np.ndarray) -> np.ndarray:
    """For each row of a symmetric match matrix, the lowest row that links lead to."""
    label = np.arange(len(match))
    while True:
        lowest = np.minimum(label, np.where(match, label[None, :], len(match)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def _compare(threshold: float):
    """Compare the documents of each tile; tiles arrive sorted, so one is in memory at a time."""

    def tile(rows: pa.Table) -> pa.RecordBatch:
        node, part, copies = (rows[c].to_numpy() for c in ("node", "part", "copies"))
        match = matching([np.frombuffer(g, np.uint64) for g in rows["grams"].to_pylist()], threshold)
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            match &= part[:, None] != part[None, :]  # pairs inside a part are compared in that part's own tile
        linked = match.any(axis=1)
        return pa.RecordBatch.from_pydict(
            {
                "node": pa.array(node[linked]),
                "peer": pa.array(node[components(match)][linked]),
                "links": pa.array((match @ copies)[linked].astype(np.int64)),
            }
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("label", "low", "high")])
            cuts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if held and tuple(keys[:, a]) != current:
                    yield tile(pa.Table.from_batches(held))
                    held = []
                current = tuple(keys[:, a])
                held.append(batch.slice(a, b - a))
        if held:
            yield tile(pa.Table.from_batches(held))

    return compare


def near_duplicate_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """``docs`` plus class_id, n_links and is_first.

    ``n_links`` counts the other documents at or above the threshold. Links, followed to any depth, make
    the classes; ``class_id`` is the smallest key of a class, and ``is_first`` marks one row per class: the
    one with the smallest key (null keys last), stored first. A text without words, null or empty, matches
    nothing and is a class of its own. Rows that share a key are separate documents. Input columns named
    like the added ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    bands, rows = choose_bands(threshold, recall)
    blocks = scratch.save(packed.pack_documents(docs, text, key), "blocks", packed.READ_TOGETHER)
    signed = blocks.select("block", "text", "key").mapInArrow(
        _sign(n, bands, rows), "block long, place int, key long, print1 long, print2 long, bands array<long>"
    )
    signatures = scratch.save(signed.withColumn("node", F.monotonically_increasing_id()), "signatures")

    sets = signatures.where("print1 is not null").groupBy("print1", "print2").agg(
        F.min(F.struct("node", "block", "place", "bands")).alias("m"), F.count(F.lit(1)).alias("copies")
    )
    sets = scratch.save(sets.select("print1", "print2", "copies", "m.*"), "sets")
    values = sets.select("node", F.posexplode("bands").alias("band", "value"))
    lowest = values.groupBy("band", "value").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    proposed = values.join(lowest, ["band", "value"]).where("node != first")
    groups = connected_components(proposed.select(F.col("node").alias("src"), F.col("first").alias("dst")))

    groups = with_group_totals(groups, "label", F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    wanted = sets.join(groups, "node").groupBy("block")
    wanted = wanted.agg(F.collect_list(F.struct("place", "node", "label", "parts", "copies")).alias("wanted"))
    members = (
        blocks.select("block", "text")
        .join(wanted, "block")
        .mapInArrow(_fetch_sets(n), "node long, label long, parts int, copies long, grams binary")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("*", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    )
    tiles = members.repartition("label", "low", "high").sortWithinPartitions("label", "low", "high")
    found = scratch.save(
        tiles.select("label", "low", "high", "part", "node", "copies", "grams").mapInArrow(
            _compare(threshold), "node long, peer long, links long"
        ),
        "matches",
    )
    classes = connected_components(found.select(F.col("node").alias("src"), F.col("peer").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_set = sets.join(classes, "node", "left").join(links, "node", "left")
    by_set = by_set.select(
        "print1",
        "print2",
        F.coalesce("label", "node").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    judged = signatures.drop("bands").join(by_set, ["print1", "print2"], "left")
    judged = judged.select(
        "block", "place", "key", "node", F.coalesce("class", "node").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    order = F.struct(F.col("key").isNull(), "key", "node")
    verdicts = (
        with_group_totals(judged, "class", F.min(order).alias("first"))
        .groupBy("block")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "place", F.col("first.key").alias("class_id"), "n_links", (F.col("first.node") == F.col("node")).alias("is_first")
                    )
                )
            ).alias("verdict")
        )
    )
    rows_out = blocks.drop("key").join(verdicts, "block").select(F.inline(F.arrays_zip("text", "rest", "verdict")))
    added = ["class_id", "n_links", "is_first"]
    return packed.unpack(rows_out.select("text", "rest", "verdict.*"), docs, text, added, F.col("text"))
