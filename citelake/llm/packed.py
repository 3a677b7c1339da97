"""Documents packed into blocks of a few megabytes, and word hashes of a whole block at once.

Operators that look at every word window or n-gram of a corpus work on blocks: one row holds the
columns of some hundred documents as arrays. Blocks are stored once, so later steps can send facts
back to ``(block, word number)`` instead of repeating document ids and texts in every shuffle.
Inside a task numpy handles all words of a block together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4_000_000
READ_TOGETHER = 2  # blocks in one row group of a stored table
SEGMENT = 1 << 18
BASE = 0x9E3779B97F4A7C15  # an odd multiplier, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def slices(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``block_bytes`` of text, which is their first column."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(0)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // block_bytes, prepend=0, append=-1))
        for lo, hi in zip(np.r_[0, cuts[:-1]], cuts):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def pack_documents(docs: DataFrame, text: str, key: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks ``(block, text array<string>, key array<bigint>, rest array<struct>)`` of a table.

    ``rest`` keeps all columns but the text. Inside a block, rows are sorted by key, nulls first; a
    document larger than ``block_bytes`` fills a block of its own. Store the result before use,
    with ``READ_TOGETHER`` rows to a group: block numbers follow the partitions of the scan.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
        (F.col(f"`{key}`").cast("long") if key else F.lit(0).cast("long")).alias("key"),
        F.struct(F.col(f"`{text}`").isNull().alias("no_text"), F.struct(*others).alias("row") if others else F.lit(0).alias("row")).alias("rest"),
    )
    schema = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in rows.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, block_bytes):
            part = part.take(pc.sort_indices(part.column(1), null_placement="at_start"))
            bounds = pa.array([0, part.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, c) for c in part.columns], names=part.schema.names)

    return rows.mapInArrow(pack, schema).withColumn("block", F.monotonically_increasing_id())


def row_schema(blocks: DataFrame, added: str) -> T.StructType:
    """The schema of rows taken out of blocks: ``rest`` and added columns."""
    return T.StructType([T.StructField("rest", blocks.schema["rest"].dataType.elementType), *T.StructType.fromDDL(added)])


def unpack(rows: DataFrame, docs: DataFrame, text: str, added: list[str], new_text: Column | None = None) -> DataFrame:
    """Rows with the columns of ``docs`` in their order and the added ones, which replace those of the same name.

    ``new_text`` stands in for the text, which stays null where it was null; without it the text is left out.
    """
    columns = [
        F.when(~F.col("rest.no_text"), new_text).alias(c) if c == text else F.col(f"rest.row.`{c}`").alias(c)
        for c in docs.columns
        if c not in added and (c != text or new_text is not None)
    ]
    return rows.select(*columns, *added)


def unpack_column(column: pa.Array, row: int) -> pa.Array:
    """The array that a block keeps in one of its columns."""
    return column.slice(row, 1).flatten()


def splitmix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(8)
def powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(2)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case`` A-Z get those of a-z."""
    values = splitmix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


class Words(NamedTuple):
    """The words of some texts: byte ranges in their joined bytes, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' joined UTF-8 bytes and the offsets between them, without copying."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    before = np.r_[False, inside[:-1]]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    begins = inside & ~before
    begins[bounds] = inside[bounds]  # a text's first character begins a word, whatever the text before ends with
    stops = before & ~inside
    stops[bounds] = before[bounds]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(stops), np.searchsorted(start, offsets))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ascending byte ranges, from prefix sums, a segment at a time."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SEGMENT, "right")))
        lo, hi = int(start[i]), int(end[j - 1])
        size = 1 << max(10, (hi - lo).bit_length())
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * powers(BASE, size)[: hi - lo], out=sums[1:])
        at = start[i:j] - lo
        out[i:j] = (sums[end[i:j] - lo] - sums[at]) * powers(INVERSE, size)[at]
        i = j
    return splitmix(out)


def hash_ranges_at(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """The same hashes for ranges of one length that may overlap."""
    out = np.zeros(len(start), np.uint64)
    values, steps = byte_values(False), powers(BASE, 1024)
    for i in range(length):
        out += values[data[start + i]] * steps[i]
    return splitmix(out)


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    return hash_ranges(words.data, words.start, words.end, byte_values(fold_case))


def hash_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of ``width`` words inside one text, and their first words' numbers."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = 1 << max(10, n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, size)[:n], out=sums[1:])
    windows = splitmix((sums[width:] - sums[:-width]) * powers(INVERSE, size)[: n - width + 1])
    room = np.repeat(first[1:], np.diff(first))[: n - width + 1] - np.arange(n - width + 1)
    at = np.flatnonzero(room >= width)
    return windows[at], at


def encode_rising(numbers: np.ndarray) -> bytes:
    """Ascending integers as bytes: the first one, then the steps in the narrowest type, byte plane by byte plane."""
    if not len(numbers):
        return b""
    steps = np.diff(numbers.astype(np.int64)).astype(np.uint64)
    width = np.min_scalar_type(int(steps.max(initial=0))).itemsize
    planes = steps.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + np.int64(numbers[0]).tobytes() + planes.tobytes()


def decode_rising(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.int64)
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=9).reshape(width, -1)
    steps = np.ascontiguousarray(planes.T).reshape(-1).view(f"<u{width}").astype(np.uint64).view(np.int64)
    return np.cumsum(np.r_[np.frombuffer(data, np.int64, 1, 1), steps])


def encode_plain(numbers: np.ndarray) -> bytes:
    """Fixed-width numbers as bytes, byte plane by byte plane, so that constant high bytes compress away."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.dtype.itemsize).T.tobytes()


def decode_plain(data: bytes, dtype: str = "uint64") -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(dtype)


def shard_bits(units: int, per_shard: int) -> int:
    """How many leading hash bits split ``units`` entries into shards of about ``per_shard`` entries."""
    return max(4, int(np.ceil(np.log2(max(1, units / per_shard)))))
