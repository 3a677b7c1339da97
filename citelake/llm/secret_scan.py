"""Secrets in texts: known formats by pattern, other keys by how random their characters follow each other.

Two Markov models over character pairs, one of random strings and one of ordinary identifiers, give a
string two likelihoods; where their log ratio is high, the string is a key rather than a name. Spark counts
the pairs in labelled strings, and the table of log ratios becomes a literal of the scan, which is one
projection of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE_DOCUMENTS = 100
#: A string counts as random where that is this many times (e to the power of it) likelier than a name.
THRESHOLD = 7.0
CHUNK = 256


class Format(NamedTuple):
    """A known format of secrets: matches count whose pattern group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = (
    Format("assign", ASSIGNED, group=2, least=12),
    Format("access", r"AKIA[A-Z0-9]{14,}"),
    Format("hex", r"[0-9a-f]{16,}"),
)
#: What may be a key in no known format.
CANDIDATE = Format("random", r"[A-Za-z0-9+/_-]{16,}={0,2}")


class Model(NamedTuple):
    """Log likelihood ratio, random to ordinary, of each character given the one before it."""

    ratios: np.ndarray

    def column(self) -> Column:
        """The table as one array literal, row by row."""
        return F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios.ravel())), ",").cast("array<double>")


def labelled_strings(docs: DataFrame, text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings and whether they are random, from about ``sample_documents`` documents chosen by a hash of their text.

    Ordinary ones are the words of the texts and identifiers joined from neighbouring words; random ones are
    digests of the same words, written in the alphabets that keys use.
    """
    every = max(1, docs.count() // max(1, sample_documents))
    body = F.col(f"`{text}`").cast("string")
    words = F.regexp_extract_all(body, F.lit(r"\b[A-Za-z]{2,}\b"), F.lit(0))
    pairs = docs.where(F.pmod(F.xxhash64(body), F.lit(every)) == 0).select(words.alias("words"))
    pairs = pairs.select(F.explode(F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("next"))).alias("pair"))
    pairs = pairs.groupBy(F.col("pair.words").alias("a")).agg(F.min(F.coalesce("pair.next", F.lit("id"))).alias("b"))
    digest = F.unhex(F.sha2(F.concat("a", "b"), 256))
    base64 = F.base64(digest)
    number = F.pmod(F.xxhash64("a", "b"), F.lit(100)).cast("string")
    snake = F.concat_ws("_", "a", "b", number)
    ordinary = [F.col("a"), snake, F.upper(snake), F.concat("a", F.initcap("b")), F.lower(F.concat_ws("-", "a", "b")), F.concat_ws("/", "a", "b")]
    random = [base64, F.lower(F.hex(digest)), F.upper(F.regexp_replace(base64, "[+/=]", "")), F.translate(base64, "+/", "-_")]
    labelled = [F.struct(s.alias("string"), F.lit(label).alias("is_random")) for label, strings in ((False, ordinary), (True, random)) for s in strings]
    return pairs.select(F.explode(F.array(*labelled)).alias("x")).select("x.*")


def learn_model(strings: DataFrame, string: str = "string", is_random: str = "is_random") -> Model:
    """Count character pairs in labelled strings; half a pair is added to each, so none is impossible.

    Null strings, strings without a label and characters outside the alphabet take no part.
    """
    chars = F.split(F.col(f"`{string}`"), "")
    pairs = strings.where(F.col(f"`{is_random}`").isNotNull()).select(F.col(f"`{is_random}`").alias("is_random"), chars.alias("chars"))
    pairs = pairs.select("is_random", F.explode(F.expr("zip_with(chars, slice(chars, 2, size(chars)), (a, b) -> a || b)")).alias("pair"))
    known = F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$")
    place = {c: i for i, c in enumerate(ALPHABET)}
    counts = np.full((2, len(ALPHABET), len(ALPHABET)), 0.5)
    for row in pairs.groupBy("is_random", "pair").count().where(known).collect():  # at most one row per pair and label
        counts[int(row["is_random"]), place[row["pair"][0]], place[row["pair"][1]]] += row["count"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return Model(chances[1] - chances[0])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _totals_before(values: Column) -> Column:
    """For each entry of an array, the sum of those before it; in chunks, since every append copies its array."""

    def running(part: Column, start: Column) -> Column:
        zero = F.struct(F.expr("cast(array() as array<bigint>)").alias("sums"), start.cast("long").alias("total"))

        def add(state: Column, value: Column) -> Column:
            return F.struct(F.array_append(state["sums"], state["total"]).alias("sums"), (state["total"] + value).alias("total"))

        return F.aggregate(part, zero, add, lambda state: state["sums"])

    last = F.floor((F.size(values) - 1) / CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * CHUNK + 1, F.lit(CHUNK)))
    sums = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda total, x: total + x))
    return _let(chunks, lambda c: F.flatten(F.zip_with(c, running(sums, F.lit(0)), running)))


def find_spans(text: Column, f: Format) -> Column:
    """All matches of a format, leftmost first, as array of (start, end, found), counted in characters; null without any."""

    def spans(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, f.pattern), F.lit(1), F.size(found)), lambda gap: F.length(gap))
        ends = F.zip_with(gaps, found, lambda gap, x: F.struct((gap + F.length(x)).cast("long").alias("size"), x.alias("found")))

        def place(x: Column, before: Column) -> Column:
            end = before + x["size"]
            return F.struct((end - F.length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found"))

        placed = _let(ends, lambda e: F.zip_with(e, _let(F.transform(e, lambda x: x["size"]), _totals_before), place))
        return F.when(F.size(found) > 0, F.filter(placed, lambda span: _long_enough(span["found"], f)))

    return _let(F.regexp_extract_all(text, F.lit(f.pattern), F.lit(0)), spans)


def _long_enough(found: Column, f: Format) -> Column:
    return F.length(F.regexp_extract(found, f.pattern, f.group)) >= f.least


def _blank(text: Column, f: Format) -> Column:
    """The text with spaces in place of the secrets of one format."""

    def hide(found: Column) -> Column:
        hidden = F.transform(found, lambda x: F.when(_long_enough(x, f), F.rpad(F.lit(""), F.length(x), " ")).otherwise(x))
        parts = F.zip_with(F.split(text, f.pattern), hidden, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit(""))))
        return F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)

    return _let(F.regexp_extract_all(text, F.lit(f.pattern), F.lit(0)), hide)


def log_ratio(string: Column, ratios: Column) -> Column:
    """How much likelier, as a logarithm, a string's characters are in a random string than in a name."""
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    steps = _let(places, lambda p: F.zip_with(F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p)), lambda a, b: (a - 1) * len(ALPHABET) + b))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.coalesce(F.get(ratios, step - 1), F.lit(0.0)))


def scan_secrets(
    docs: DataFrame, model: Model, text: str = "text", formats: tuple[Format, ...] = FORMATS, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` plus secrets, an array of (start, place, kind, end) sorted by start, then by the formats' order.

    Positions count characters of the whole text, the end exclusive. Known formats may overlap each other.
    Strings outside them are of kind 'random' where the model's log ratio reaches ``threshold``. Null and
    empty texts hold none. An input column named secrets is replaced.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), body.alias("body"), body.alias("rest"))
    kinds = []
    for place, f in enumerate(formats):
        spans = _named(find_spans(F.col("body"), f), place, f.kind)
        rows = rows.select("row", "body", _blank(F.col("rest"), f).alias("rest"), *kinds, spans.alias(f"spans_{place}"))
        kinds.append(f"spans_{place}")
    names = F.filter(find_spans(F.col("rest"), CANDIDATE), lambda s: log_ratio(s["found"], model.column()) >= threshold)
    every = F.array(*kinds, _named(names, len(formats), CANDIDATE.kind))
    secrets = F.array_sort(F.flatten(F.transform(every, lambda spans: F.coalesce(spans, F.expr(f"cast(array() as array<{SPAN}>)")))))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "secrets"], secrets.alias("secrets"))


SPAN = "struct<start: bigint, place: int, kind: string, end: bigint>"


def _named(spans: Column, place: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def of_kinds(secrets: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def spans_text(secrets: Column) -> Column:
    """Secrets as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
