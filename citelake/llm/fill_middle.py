"""Texts reordered so that a model learns to fill a gap: prefix, suffix, then the middle.

Two units of a text (lines, words or characters) are drawn as cuts. Where its units end is kept as a
compressed set of positions in the manner of Roaring bitmaps: positions that share their upper bits form a
container, stored as an array, a bitmap or runs, whichever is smallest. Selecting the k-th end finds the
container by its cumulative cardinality and then selects inside it.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
LOW_BITS = 16
BITMAP_BYTES = (1 << LOW_BITS) // 8
SPACES = (9, 10, 11, 12, 13, 32)

# The cutting runs in Python workers, which may not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArrayContainer:
    """The lower bits of each position."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class RunContainer:
    """Runs of successive positions: the first of each, and how many positions lie before it."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self.low, self.before = low[first], first.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.low[run]) + rank - int(self.before[run])


class BitmapContainer:
    """One bit per possible position."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << LOW_BITS, bool)
        bits[low] = True
        self.bytes = np.packbits(bits)

    def select(self, rank: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)
        byte = int(np.searchsorted(upto, rank, "right"))
        rank -= int(upto[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bytes[byte : byte + 1]))[rank])


def _container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for ascending positions below 2**16."""
    first = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
    if 4 * len(first) < min(2 * len(low), BITMAP_BYTES):
        return RunContainer(low, first)
    return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)


class PositionSet:
    """Ascending positions in containers, with the number of positions up to each container's end."""

    def __init__(self, positions: np.ndarray):
        high = positions >> LOW_BITS
        cuts = np.flatnonzero(np.diff(high)) + 1
        parts = np.split(positions, cuts) if len(positions) else []
        self.high = [int(p[0]) >> LOW_BITS for p in parts]
        self.containers = [_container((p & 0xFFFF).astype(np.uint16)) for p in parts]
        self.upto = np.cumsum([len(p) for p in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.upto, rank, "right"))
        rank -= int(self.upto[at - 1]) if at else 0
        return (self.high[at] << LOW_BITS) + self.containers[at].select(rank)


def unit_ends(text: str, unit: str = "line") -> np.ndarray:
    """Where the text's units end, in characters. A word takes the white space after it along."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if unit == "character":
        return np.arange(1, len(codes) + 1)
    if unit == "word":
        space = np.isin(codes, SPACES)
        ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    else:
        ends = np.flatnonzero(codes[:-1] == 10) + 1
    return np.append(ends, len(codes)) if len(codes) else ends


def _cuts(unit: str):
    @F.pandas_udf("units long, first long, second long")
    def cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for body, *draws in zip(text, one, other):
            ends = PositionSet(unit_ends(body, unit))
            chosen = sorted(draw % (len(ends) + 1) for draw in draws)
            rows.append((len(ends), *[ends.select(k - 1) if k else 0 for k in chosen]))
        return pd.DataFrame(rows, columns=["units", "first", "second"])

    return cuts


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    percent: int = 100,
    percent_suffix_first: int = 50,
    unit: str = "line",
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """``docs`` plus n_units, form, prefix_chars, middle_chars and fim_text; columns of these names are replaced.

    ``percent`` of the texts are reordered: form 'psm' puts the prefix first, 'spm' the suffix. Other texts,
    empty and null ones, and those that hold a marker keep their order as form 'plain', without cuts. All
    draws come from a digest of the seed and the row's key (null counts as an empty one), so equal rows are
    cut alike on every run. A null text gives an empty fim_text.
    """
    added = ["n_units", "form", "prefix_chars", "middle_chars", "fim_text"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added or c == text]).alias("row"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("body"),
        F.array(*draws).alias("draws"),
    )
    rows = rows.withColumn("cuts", _cuts(unit)("body", F.col("draws")[0], F.col("draws")[1]))
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains("body", F.lit(marker))
    plain = (F.col("body") == "") | marked | (F.col("draws")[2] % 100 >= percent)
    suffix_first = F.col("draws")[3] % 100 < percent_suffix_first
    form = F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm")
    rows = rows.select("row", "body", "cuts", form.alias("form"))

    first, second = F.col("cuts.first"), F.col("cuts.second")
    prefix = F.concat(F.lit(markers[0]), F.substring("body", F.lit(1), first))
    suffix = F.concat(F.lit(markers[1]), F.substring("body", second + 1, F.length("body")))
    middle = F.concat(F.lit(markers[2]), F.substring("body", first + 1, second - first))
    fim_text = (
        F.when(F.col("form") == "plain", F.col("body"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    cut = F.col("form") != "plain"
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return rows.select(
        *kept,
        F.col("cuts.units").alias("n_units"),
        "form",
        F.when(cut, first).alias("prefix_chars"),
        F.when(cut, second - first).alias("middle_chars"),
        fim_text.alias("fim_text"),
    )


def original_text(fim_text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` reordered, from its result alone."""
    parts = F.split(fim_text, "|".join(re.escape(m) for m in markers))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(fim_text)
    )
