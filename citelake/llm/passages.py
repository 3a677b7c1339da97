"""Removal of passages that repeat across a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Spark brings equal hashes
together; each window but the earliest (smallest key, then position) is a repeat, and the words that
repeats cover, merged into maximal intervals, are cut from the text. Before the shuffle each block
sends a hash once, however often it holds it, so a passage that fills a third of the corpus costs one
entry per block. Two different windows share a 64-bit hash with a chance of about
``windows**2 / 2**65``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.llm import packed
from citelake.scratch import Scratch

WINDOWS_PER_SHARD = 2_000_000


def _send_windows(width: int, bits: int):
    """For each block and shard: the block's distinct windows, and in one shard the block's own repeats."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = packed.find_words(packed.unpack_column(batch.column("text"), row))
                keys = packed.unpack_column(batch.column("key"), row).fill_null(np.iinfo(np.int64).min).to_numpy()
                hashes, at = packed.hash_windows(packed.hash_words(words), words.first, width)
                if not len(at):
                    continue
                _, first = np.unique(hashes, return_index=True)
                repeats = np.ones(len(at), bool)
                repeats[first] = False
                first.sort()
                shard = (hashes[first] >> np.uint64(64 - bits)).astype(np.uint32)
                order = np.argsort(shard, kind="stable")
                first, shard = first[order], shard[order]
                key = np.repeat(keys, np.diff(words.first))[at[first]]
                cuts = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(shard)]
                parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                block = batch.column("block")[row].as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([*(int(shard[p.start]) for p in parts), block % (1 << bits)], pa.int32()),
                        "block": pa.array([block] * (len(parts) + 1), pa.int64()),
                        "at": [*(packed.encode_rising(at[first[p]]) for p in parts), packed.encode_rising(at[repeats])],
                        "key": [*(packed.encode_rising(key[p]) for p in parts), b""],
                        "hash": [*(packed.encode_plain(hashes[first[p]]) for p in parts), b""],
                    }
                )

    return send


def _find_repeats(table: pa.Table) -> pa.Table:
    """Of one shard: the windows that are not the earliest with their hash, by block."""
    blocks = table["block"].to_numpy()
    sizes, hashes, ats, keys, out = [], [], [], [], {"block": [], "at": []}
    for at, key, code in zip(table["at"].to_pylist(), table["key"].to_pylist(), table["hash"].to_pylist()):
        ats.append(packed.decode_rising(at).astype(np.int32))
        hashes.append(packed.decode_plain(code))
        keys.append(packed.decode_rising(key))
        sizes.append(len(hashes[-1]))
    for block, at, n in zip(blocks, ats, sizes):
        if len(at) and not n:  # repeats that the block found by itself
            out["block"].append(int(block))
            out["at"].append(packed.encode_rising(at))
    sizes = np.array(sizes)
    source = np.repeat(np.arange(len(sizes)), sizes)
    at = np.concatenate([a if n else a[:0] for a, n in zip(ats, sizes)])
    hashes, keys = np.concatenate(hashes), np.concatenate(keys)
    order = np.argsort(hashes)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[same[1:] | same[:-1]]
    shared = shared[np.lexsort((at[shared], blocks[source[shared]], keys[shared], hashes[shared]))]
    later = shared[1:][hashes[shared][1:] == hashes[shared][:-1]]
    later.sort()
    cuts = np.searchsorted(source[later], np.arange(len(sizes) + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        out["block"].append(int(blocks[i]))
        out["at"].append(packed.encode_rising(at[later[cuts[i] : cuts[i + 1]]]))
    return pa.table({"block": pa.array(out["block"], pa.int64()), "at": pa.array(out["at"], pa.binary())})


def _cut(width: int):
    """Cut the words that repeats cover from the texts of each block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = packed.unpack_column(batch.column("text"), row)
                words = packed.find_words(texts)
                edge = np.zeros(len(words.start) + 1, np.int32)
                for at in packed.unpack_column(batch.column("ats"), row).to_pylist():
                    at = packed.decode_rising(at)
                    edge += np.bincount(at, minlength=len(edge)).astype(np.int32)
                    edge -= np.bincount(at + width, minlength=len(edge)).astype(np.int32)
                covered = np.cumsum(edge[:-1]) > 0
                counts = np.r_[0, np.cumsum(covered)]
                removed = counts[words.first[1:]] - counts[words.first[:-1]]
                changed = np.flatnonzero(removed)
                kept, spans = texts.to_pylist() if len(changed) else texts, [[] for _ in range(len(texts))]
                for d in changed:
                    lo, hi = words.first[d], words.first[d + 1]
                    flips = np.flatnonzero(np.diff(np.r_[False, covered[lo:hi], False]))
                    begin, stop = flips[::2], flips[1::2]
                    spans[d] = [{"first_word": int(a), "words": int(b - a)} for a, b in zip(begin, stop)]
                    # Each gap runs to the next kept word, or to the last covered one at the end of the text.
                    after = [words.start[lo + b] if lo + b < hi else words.end[hi - 1] for b in stop]
                    edges = [words.offsets[d], *(x for a, b in zip(begin, after) for x in (words.start[lo + a], b)), words.offsets[d + 1]]
                    kept[d] = b"".join(words.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
                yield pa.RecordBatch.from_arrays(
                    [
                        packed.unpack_column(batch.column("rest"), row),
                        pa.array(kept, pa.string()),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(spans, pa.list_(pa.struct({"first_word": pa.int64(), "words": pa.int64()}))),
                    ],
                    names=["rest", "kept_text", "n_words", "n_removed", "removed_spans"],
                )

    return cut


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """``docs`` with repeats cut from the text, plus n_words, n_removed and removed_spans.

    A word goes if a window of ``width`` words that covers it also starts earlier: under a smaller key,
    or earlier in the same text. Windows are judged on the input. What is kept keeps its white space.
    A null text has no words and stays null; a null key counts as the smallest. Of rows that share a
    key, the one stored first counts as earlier. Texts shorter than a window stay whole. Input columns
    named like the three added ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    blocks = scratch.save(packed.pack_documents(docs, text, key), "blocks", packed.READ_TOGETHER)
    size = blocks.select(F.sum(F.expr("aggregate(text, 0L, (n, t) -> n + octet_length(t))"))).first()[0] or 0
    bits = packed.shard_bits(size // 6, WINDOWS_PER_SHARD)
    windows = blocks.select("block", "text", "key").mapInArrow(
        _send_windows(width, bits), "shard int, block long, at binary, key binary, hash binary"
    )
    repeats = scratch.save(windows.groupBy("shard").applyInArrow(_find_repeats, "block long, at binary"), "repeats")
    found = repeats.groupBy("block").agg(F.collect_list("at").alias("ats"))
    joined = blocks.select("block", "text", "rest").join(found, "block", "left")
    joined = joined.select("text", "rest", F.coalesce("ats", F.array().cast("array<binary>")).alias("ats"))
    added = "n_words long, n_removed long, removed_spans array<struct<first_word: long, words: long>>"
    cut = joined.mapInArrow(_cut(width), packed.row_schema(blocks, "kept_text string, " + added))
    return packed.unpack(cut, docs, text, ["n_words", "n_removed", "removed_spans"], F.col("kept_text"))
