"""Sampled SentencePiece segmentation, and its exact inverse.

The segmentation of a text is drawn from all its segmentations into vocabulary pieces, each weighted by
the product of its pieces' weights (forward filtering, backward sampling). Draws depend on the row's key
and a seed alone, so a rerun, a retried task or other partitions give the same pieces.

Pieces hold a space only at their start, so a text falls apart into independent units: the spaces before
a word and the word. A block computes the lattice of each distinct unit once and then samples all
occurrences together. Characters without a piece become byte pieces, and so does the character U+2581,
which pieces use for a space; that keeps decoding lossless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelake.llm import packed

SPACE_MARK = "▁"
SLOT_BITS = 22
BLOCK_BYTES = 500_000  # the lattice of a block takes some two hundred times its size


class Vocabulary(NamedTuple):
    """Piece bytes by id (a space for the mark), log weights, byte piece ids, and hash slots to find pieces."""

    data: np.ndarray
    offsets: np.ndarray
    log_weight: np.ndarray
    byte_ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    spare: dict


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(2)
def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces.

    Weights fall with a piece's place in the vocabulary as frequencies do (Zipf's law): the scores of a
    byte-pair model are merge ranks, not probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, byte_ids = [], np.zeros(256, np.int32)
    for i in range(len(model)):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
            texts.append(bytes([int(model.id_to_piece(i)[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(model.id_to_piece(i).replace(SPACE_MARK, " ").encode())
    if not byte_ids.any():
        raise ValueError(f"{model_file} has no byte pieces, so it cannot encode every text without loss")
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    hashes = packed.hash_ranges(data, offsets[:-1], offsets[1:], packed.byte_values(False))
    ordinary = np.array([bool(t) and not model.is_byte(i) for i, t in enumerate(texts)])
    slots = np.zeros(1 << SLOT_BITS, np.int32)
    ids = np.flatnonzero(ordinary)[::-1]
    slot = hashes[ids] >> np.uint64(64 - SLOT_BITS)
    slots[slot] = ids
    left = ids[slots[slot] != ids]  # their slot went to another piece
    rank = np.arange(len(texts))
    return Vocabulary(
        data,
        offsets,
        -np.log((rank + 1) * np.log(len(texts))),
        byte_ids,
        hashes,
        np.unique(np.diff(offsets)[ordinary])[::-1],
        slots,
        {int(hashes[i]): int(i) for i in left},
    )


def _find_pieces(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """The ids of the pieces with these hashes; 0 where there is none."""
    ids = vocabulary.slots[hashes >> np.uint64(64 - SLOT_BITS)]
    missed = np.flatnonzero((ids != 0) & (vocabulary.hashes[ids] != hashes))
    ids[missed] = 0
    if len(missed):
        spare = np.fromiter(vocabulary.spare, np.uint64, len(vocabulary.spare))
        for i in missed[np.isin(hashes[missed], spare)]:
            ids[i] = vocabulary.spare[int(hashes[i])]
    return ids


class Lattice(NamedTuple):
    """For every node, numbered through all units, the pieces that end there and their chances."""

    first_node: np.ndarray
    last_node: np.ndarray
    begin: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    chance: np.ndarray


def _lattice(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray, alpha: float) -> Lattice:
    """Forward filtering over the units whose bytes lie in ``data`` between ``bounds``."""
    size = len(data)
    unit = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    room = bounds[1:][unit] - np.arange(size)
    head = (data & 0xC0) != 0x80
    width = 1 + (data >= 0xC0).astype(np.int64) + (data >= 0xE0) + (data >= 0xF0)
    has_piece = np.zeros(size, bool)
    starts, lengths, pieces = [], [], []
    for length in vocabulary.lengths:
        at = np.flatnonzero(head & (room >= length))
        ids = _find_pieces(vocabulary, packed.hash_ranges_at(data, at, length))
        at, ids = at[ids > 0], ids[ids > 0]
        has_piece[at[width[at] == length]] = True
        starts.append(at)
        lengths.append(np.full(len(at), length))
        pieces.append(ids)
    owner = np.maximum.accumulate(np.where(head, np.arange(size), 0))
    bare = np.flatnonzero(~has_piece[owner])  # all bytes of characters without a piece
    starts, lengths = np.concatenate([*starts, bare]), np.concatenate([*lengths, np.ones(len(bare), np.int64)])
    pieces = np.concatenate([*pieces, vocabulary.byte_ids[data[bare]]])

    source = starts + unit[starts]
    target = source + lengths
    depth = starts + lengths - bounds[:-1][unit[starts]]
    # Level by level, node by node, longest piece first: one order only, so that sums and draws repeat exactly.
    order = np.argsort((target + depth * np.int64(size + len(bounds))) * (int(vocabulary.lengths[0]) + 1) - lengths)
    source, target, pieces, depth = source[order], target[order], pieces[order], depth[order]
    weight = alpha * vocabulary.log_weight[pieces]
    runs = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else np.zeros(0, np.int64)
    nodes = size + len(bounds) - 1
    forward = np.full(nodes, -np.inf)
    first = bounds[:-1] + np.arange(len(bounds) - 1)
    forward[first] = 0
    levels = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1], True]) if len(depth) else np.zeros(1, np.int64)
    run_levels = np.searchsorted(runs, levels)
    for a, b, i, j in zip(levels, levels[1:], run_levels, run_levels[1:]):
        forward[target[runs[i:j]]] = np.logaddexp.reduceat(forward[source[a:b]] + weight[a:b], runs[i:j] - a)
    begin = np.zeros(nodes, np.int64)
    begin[target[runs]] = runs
    return Lattice(first, bounds[1:] + np.arange(len(bounds) - 1), begin, source, pieces, np.exp(forward[source] + weight - forward[target]))


def _sample(lattice: Lattice, unit: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backward sampling: the pieces of each occurrence in order, and how many each has."""
    live, node, steps = np.arange(len(unit)), lattice.last_node[unit], []
    count = np.zeros(len(unit), np.int64)
    while len(live):
        draw = (packed.splitmix(seed[live] + np.uint64(len(steps) + 1)) >> np.uint64(11)) * 2.0**-53
        edge = lattice.begin[node]
        draw -= lattice.chance[edge]
        more = np.flatnonzero(draw > 1e-9)
        while len(more):
            edge[more] += 1
            draw[more] -= lattice.chance[edge[more]]
            more = more[draw[more] > 1e-9]
        steps.append((live, lattice.piece[edge]))
        count[live] += 1
        node = lattice.source[edge]
        going = node != lattice.first_node[unit[live]]
        live, node = live[going], node[going]
    end, out = np.cumsum(count), np.empty(count.sum(), np.int32)
    for i, (who, piece) in enumerate(steps):
        out[end[who] - 1 - i] = piece
    return out, count


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some ranges joined, and their new bounds."""
    bounds = np.r_[0, np.cumsum(size)]
    return data[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])], bounds


def segment(vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, alpha: float, seed: int) -> pa.ListArray:
    """Sampled piece ids of each text."""
    data, offsets = packed.text_bytes(texts)
    data = np.insert(data, offsets[:-1], 32)  # every text begins with a space, as the vocabulary expects
    offsets = offsets + np.arange(len(offsets))
    space, control = data == 32, data < 32
    cut = control | (space & np.r_[True, ~space[:-1]])
    cut[1:] |= control[:-1]
    cut[offsets[:-1]] = True
    start = np.flatnonzero(cut)
    end = np.r_[start[1:], len(data)]
    hashes = packed.hash_ranges(data, start, end, packed.byte_values(False))
    _, at, unit = np.unique(hashes, return_index=True, return_inverse=True)
    lattice = _lattice(vocabulary, *_gather(data, start[at], end[at] - start[at]), alpha)
    first = np.searchsorted(start, offsets)
    place = np.arange(len(start)) - np.repeat(first[:-1], np.diff(first))
    row = np.repeat(packed.splitmix(keys.view(np.uint64) ^ np.uint64(seed)), np.diff(first))
    pieces, count = _sample(lattice, unit, packed.splitmix(row + place.astype(np.uint64) * np.uint64(packed.BASE)))
    bounds = np.r_[0, np.cumsum(count)][first]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, alpha: float, seed: int) -> Iterator[pa.RecordBatch]:
    """Batches of (text, key, others), a small part at a time, with the piece ids of each text."""
    for part in packed.slices(batches, BLOCK_BYTES):
        texts = part.column("text")
        ids = segment(vocabulary, texts.fill_null(""), part.column("key").to_numpy(), alpha, seed)
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        yield part.append_column("piece_ids", ids)


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, ids: str) -> Iterator[pa.RecordBatch]:
    """Batches with the text that the pieces of each row spell."""
    for batch in batches:
        lists = batch.column(ids)
        numbers = lists.flatten().to_numpy(zero_copy_only=False)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = np.r_[0, np.cumsum(sizes)]
        texts = []
        for a, b, given in zip(bounds, bounds[1:], lists.is_valid().to_pylist()):
            own = numbers[a:b]
            data, _ = _gather(vocabulary.data, vocabulary.offsets[own], np.diff(vocabulary.offsets)[own])
            texts.append(data[1:].tobytes().decode() if given else None)  # without the space put before the text
        yield batch.append_column("decoded_text", pa.array(texts, pa.string()))


def encode_pieces(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    model_file: str | None = None,
    alpha: float = 1.0,
    seed: int = 0,
    decode: bool = False,
) -> DataFrame:
    """``docs`` plus piece_ids, a sampled segmentation of the whole text; null for a null text.

    A large ``alpha`` prefers likely segmentations, a small one varies more. Equal rows get equal pieces;
    null keys are a key like any other. With ``decode`` the text that the pieces spell is added as
    decoded_text, by the same Python worker, which saves the memory of a second one. Input columns named like
    the added ones are replaced.
    """
    added = ["piece_ids", "decoded_text"] if decode else ["piece_ids"]
    # As large as the model file, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file or default_model()))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in added]
    rows = docs.select(
        F.col(f"`{text}`").cast("string").alias("text"),
        F.xxhash64(F.col(f"`{key}`")).alias("key"),
        F.struct(*(others or [F.lit(0)])).alias("row"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(batches, shared.value, alpha, seed)
        return _decoded(encoded, shared.value, "piece_ids") if decode else encoded

    types = {"piece_ids": T.ArrayType(T.IntegerType()), "decoded_text": T.StringType()}
    rows = rows.mapInArrow(encode, T.StructType([*rows.schema.fields, *[T.StructField(c, types[c]) for c in added]]))
    kept = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c == text or c not in added]
    return rows.select(*kept, *added)


def decode_pieces(rows: DataFrame, ids: str = "piece_ids", model_file: str | None = None) -> DataFrame:
    """``rows`` plus decoded_text, the text that the pieces spell; null for null ids."""
    shared = rows.sparkSession.sparkContext.broadcast(read_vocabulary(model_file or default_model()))
    rows = rows.drop("decoded_text")
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded_text", T.StringType())])
    return rows.mapInArrow(lambda batches: _decoded(batches, shared.value, ids), schema)
