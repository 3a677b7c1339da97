"""Sampling a corpus to a target mix of sources, languages and topics.

Tokens are summed for every combination of the categories that the targets name or that exceed a column's
cap; all other categories of a column count as one. Iterative proportional fitting then scales the table of sums until each column has
its target shares. The ratio of fitted to present tokens is a document's weight, and documents are kept
with a probability proportional to it, so the expected tokens of the sample have all target shares at once.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = r"[\x20\x09-\x0D]+"
OTHER = "other"

# Words that point to a topic.
TOPIC_WORDS = {
    "law": ("license", "licensed", "copyright", "warranty", "court", "law"),
    "technology": ("token", "password", "software", "server", "http", "https", "key"),
    "contact": ("email", "phone", "address", "call", "mail"),
}


def topic_of(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPIC_WORDS) -> Column:
    """The topic whose words occur most often in the whole text (ties: the first named); ``other`` without any."""
    every = "|".join(sorted({w for words in topics.values() for w in words}))
    found = F.regexp_extract_all(text, F.lit(rf"(?i)\b({every})\b"), F.lit(1))

    def count(words: Column, own: tuple[str, ...]) -> Column:
        return F.size(F.filter(words, lambda w: F.lower(w).isin(*own)))

    def best(words: Column) -> Column:
        return F.greatest(
            *[
                F.struct(count(words, own).alias("n"), F.lit(-place).alias("place"), F.lit(name).alias("topic"))
                for place, (name, own) in enumerate(topics.items())
            ]
        )

    # The one-element array names the words found, so that they are looked up once.
    winner = F.transform(F.array(found), best)[0]
    return F.when(winner["n"] > 0, winner["topic"]).otherwise(OTHER)


def rake(present: np.ndarray, shares: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 1000) -> np.ndarray:
    """Scale a table until its sums along each axis have the given shares; empty cells stay empty.

    The share of a category that has nothing is spread over the others of its axis.
    """
    fitted = present / max(present.sum(), 1e-300)
    for _ in range(rounds):
        error = 0.0
        for axis, share in enumerate(shares):
            sums = fitted.sum(axis=tuple(i for i in range(fitted.ndim) if i != axis))
            wanted = np.where(sums > 0, share, 0)
            wanted = wanted / wanted.sum() if wanted.sum() else sums
            factor = np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)
            error = max(error, float(np.abs(sums - wanted).max(initial=0)))
            fitted = fitted * factor.reshape([-1 if i == axis else 1 for i in range(fitted.ndim)])
        if error < tolerance:
            break
    return fitted


def _cell(value: Column, named: Mapping[str, float]) -> Column:
    """The place of a value among the named ones; all others, null among them, share the place after these."""
    return F.coalesce(*[F.when(value == name, F.lit(i)) for i, name in enumerate(named)], F.lit(len(named)))


def _chances(sums: DataFrame, targets: Mapping[str, Mapping[str, float]], marks: list[str]) -> tuple[np.ndarray, float]:
    """The sampling probability of every combination of categories, and the tokens to expect in the sample."""
    present = np.zeros([len(named) + 1 for named in targets.values()])
    cells = [_cell(F.col(m), named).alias(m) for m, named in zip(marks, targets.values())]
    for row in sums.select(*cells, "n").groupBy(*marks).agg(F.sum("n")).collect():  # at most one row for each combination
        present[tuple(row[:-1])] = row[-1] or 0
    shares = [np.array([*named.values(), max(0.0, 1 - sum(named.values()))]) for named in targets.values()]
    weight = np.divide(rake(present, shares), present, out=np.zeros_like(present), where=present > 0)
    chance = weight / max(weight.max(initial=0), 1e-300)
    return chance, float((chance * present).sum())


def sample_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]],
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    caps: Mapping[str, float] | None = None,
) -> DataFrame:
    """A sample of ``docs`` whose tokens have the target shares of every column in ``targets``, plus sampling_probability.

    Shares that a column's targets leave open go to its other categories together, null among them. ``caps``
    gives columns the largest share that any one category may have: those that would exceed it in the sample
    get it as their target, and the others keep their proportions. Where a column has too few categories for
    its cap, they get equal shares; null has no cap. The combination in shortest supply is kept whole and the
    rest thinned to match. A document's draw depends on its key, its text and the seed, so equal rows share
    their fate. Texts without words weigh nothing and are kept like the rest of their combination; one without
    any tokens is left out. An input column named sampling_probability is replaced.
    """
    caps = caps or {}
    targets = {c: dict(targets.get(c, {})) for c in [*targets, *(c for c in caps if c not in targets)]}
    marks = [f"_mix_{i}" for i in range(len(targets))]
    tokens = F.size(F.filter(F.split(F.col(f"`{text}`"), WORDS), lambda w: w != ""))
    values = [F.col(f"`{c}`") if c in caps else F.when(F.col(f"`{c}`").isin(*named), F.col(f"`{c}`")) for c, named in targets.items()]
    values = [v.alias(m) for v, m in zip(values, marks)]
    sums = docs.select(*values, F.greatest(tokens, F.lit(0)).alias("n")).groupBy(*marks).agg(F.sum("n").alias("n")).persist()

    def with_chance(rows: DataFrame, columns: list[Column]) -> DataFrame:
        """``rows`` with the sampling probability of the categories in ``columns``."""
        table = [(*map(int, place), float(chance[place])) for place in np.ndindex(*chance.shape)]
        cells = [f"_cell_{i}" for i in range(len(marks))]
        schema = ", ".join([*(f"{c} int" for c in cells), "sampling_probability double"])
        placed = rows.select("*", *[_cell(v, named).alias(c) for v, named, c in zip(columns, targets.values(), cells)])
        return placed.join(F.broadcast(docs.sparkSession.createDataFrame(table, schema)), cells).drop(*cells)

    above = True
    while above:
        chance, expected = _chances(sums, targets, marks)
        above = []
        for column, mark in zip(targets, marks):
            if column in caps and not above:
                share = F.sum(F.col("n") * F.col("sampling_probability")) / F.lit(max(expected, 1e-300))
                shares = with_chance(sums, [F.col(m) for m in marks]).where(F.col(mark).isNotNull()).groupBy(mark).agg(share.alias("share"))
                large = shares.where(F.col("share") > caps[column] + 1e-6).collect()  # fewer than 1 / cap
                above = sorted(row[0] for row in large if row[0] not in targets[column])
                targets[column].update(dict.fromkeys(above, caps[column]))
    sums.unpersist()

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`")), 11) * F.lit(2.0**-53)
    docs = docs.drop("sampling_probability")
    return with_chance(docs, [F.col(f"`{c}`") for c in targets]).where(draw < F.col("sampling_probability"))
