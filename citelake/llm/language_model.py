"""An interpolated modified Kneser-Ney bigram model of a corpus, and the scores of documents under it.

Spark counts word pairs and from them the continuation counts of words. The model is a table of shards,
each a sorted array of 64-bit hashes with an array of counts. To score, every block of documents asks
for its distinct words and pairs once; the shards are searched in place and answer in the same order,
and the answers return to the block. So the model may be larger than any machine, and a frequent word
costs one question per block. A text is its words and one end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.llm import packed
from citelake.scratch import Scratch

PAIRS_PER_SHARD = 750_000
BLOCK_BYTES = 6_000_000
START, END = np.uint64(1), np.uint64(2)
WORD, PAIR = 1, 2
TURNS = 3  # questions and shards pass through the shuffle in so many turns, each freed before the next
#: Per word: occurrences, distinct words before it, occurrences as a context, and distinct words after it that occur once, twice and more often.
STATS = 6


class Discounts(NamedTuple):
    """What modified Kneser-Ney smoothing takes off counts of one, of two, and of three or more."""

    values: np.ndarray

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many n-grams occur once to four times; small corpora that lack some get 0.5, 1 and 1.5."""
        if not (n1 and n2 and n3 and n4):
            return cls(np.array([0, 0.5, 1, 1.5]))
        y = n1 / (n1 + 2 * n2)
        return cls(np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3]))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return self.values[np.minimum(counts, 3)]


class Model(NamedTuple):
    """Shards (kind, shard, hashes, counts), the totals that smoothing needs, and the stored tables behind the shards."""

    shards: DataFrame
    bits: int
    tokens: int
    types: int
    pairs: int
    pair_discounts: Discounts
    word_discounts: Discounts
    backoff: float
    stored: tuple[DataFrame, ...]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash and that of the one before it, and where texts begin; A-Z count as a-z."""
    words = packed.find_words(texts)
    hashes = packed.hash_words(words, fold_case=True)
    before, tokens = np.insert(hashes, words.first[:-1], START), np.insert(hashes, words.first[1:], END)
    return before, tokens, words.first + np.arange(len(words.first))


def _pair_hash(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return packed.splitmix(before * np.uint64(packed.BASE) + token)


def _pair_shard(before: np.ndarray, token: np.ndarray, bits: int) -> np.ndarray:
    """Pairs with one context share a few shards, not one: frequent contexts would overfill it. Larger models use more."""
    spread = np.uint64((1 << max(4, bits - 3)) - 1)
    return (_pair_hash(before, token & spread) >> np.uint64(64 - bits)).astype(np.int32)


def _word_shard(word: np.ndarray, bits: int) -> np.ndarray:
    return (packed.splitmix(word) >> np.uint64(64 - bits)).astype(np.int32)


def _runs(values: np.ndarray) -> np.ndarray:
    """The bounds of runs of equal values."""
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)] if len(values) else np.zeros(1, np.int64)


def _count_pairs(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in packed.slices(batches, BLOCK_BYTES):
            before, tokens, _ = _tokens(part.column("text"))
            _, at, counts = np.unique(_pair_hash(before, tokens), return_index=True, return_counts=True)
            before, tokens = before[at], tokens[at]
            shard = _pair_shard(before, tokens, bits)
            order = np.lexsort((before, shard))
            before, tokens, counts, shard = before[order], tokens[order], counts[order], shard[order]
            out = {"shard": [], "before": [], "repeat": [], "token": [], "count": []}
            cuts = _runs(shard)
            for a, b in zip(cuts, cuts[1:]):
                runs = _runs(before[a:b])
                out["shard"].append(int(shard[a]))
                out["before"].append(packed.encode_plain(before[a:b][runs[:-1]]))
                out["repeat"].append(packed.encode_plain(np.diff(runs).astype(np.uint32)))
                out["token"].append(packed.encode_plain(tokens[a:b]))
                out["count"].append(packed.encode_plain(counts[a:b].astype(np.uint32)))
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int32() if k == "shard" else pa.binary()) for k, v in out.items()})

    return count


def _total(keys: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the columns of ``stats`` for equal keys; keys come out ascending."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = _runs(keys)[:-1]
    return keys[starts], np.add.reduceat(stats[:, order], starts, axis=1) if len(keys) else stats


def _count_of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and 3 or more."""
    some = np.bincount(np.minimum(counts, 5), minlength=6)
    return [int(x) for x in (*some[1:5], some[3:].sum())]


def _merge_pairs(bits: int):
    """Of one shard: its pairs with their counts, and what they add to the statistics of words."""

    def merge(table: pa.Table) -> pa.Table:
        read = lambda name, dtype: np.concatenate([packed.decode_plain(x, dtype) for x in table[name].to_pylist()])
        before, tokens = np.repeat(read("before", "uint64"), read("repeat", "uint32")), read("token", "uint64")
        counts = read("count", "uint32").astype(np.int64)
        pairs = _pair_hash(before, tokens)
        order = np.argsort(pairs)
        starts = _runs(pairs[order])[:-1]
        counts, first = np.add.reduceat(counts[order], starts), order[starts]
        rows = [(PAIR, table["shard"][0].as_py(), pairs[first].tobytes(), counts.tobytes(), len(first), _count_of_counts(counts))]
        as_token = tokens[first], np.stack([counts, np.ones_like(counts)])
        as_context = before[first], np.stack([counts, counts == 1, counts == 2, counts >= 3])
        for keys, stats in (as_token, as_context):
            words, stats = _total(keys, stats)
            shard = _word_shard(words, bits)
            order = np.argsort(shard, kind="stable")
            words, stats, shard = words[order], stats[:, order], shard[order]
            cuts = _runs(shard)
            for a, b in zip(cuts, cuts[1:]):
                rows.append((WORD, int(shard[a]), words[a:b].tobytes(), packed.encode_plain(stats[:, a:b].ravel()), b - a, None))
        kind, shard, hashes, counts, size, spread = zip(*rows)
        return pa.table(
            {
                "kind": pa.array(kind, pa.int32()),
                "shard": pa.array(shard, pa.int32()),
                "hashes": pa.array(hashes, pa.binary()),
                "counts": pa.array(counts, pa.binary()),
                "size": pa.array([int(s) for s in size], pa.int64()),
                "spread": pa.array(spread, pa.list_(pa.int64())),
            }
        )

    return merge


def _merge_words(table: pa.Table) -> pa.Table:
    """Of one shard: the statistics of its words."""
    parts = [(np.frombuffer(h, np.uint64), c) for h, c in zip(table["hashes"].to_pylist(), table["counts"].to_pylist())]
    words = np.unique(np.concatenate([h for h, _ in parts]))
    stats = np.zeros((STATS, len(words)), np.int64)
    for part, counts in parts:  # two rows of counts for words as tokens, four for words as contexts
        counts = packed.decode_plain(counts, "int64").reshape(-1, len(part))
        first = 0 if len(counts) == 2 else 2
        stats[first : first + len(counts), np.searchsorted(words, part)] += counts
    return pa.table(
        {
            "kind": pa.array([WORD], pa.int32()),
            "shard": table["shard"].slice(0, 1),
            "hashes": pa.array([words.tobytes()], pa.binary()),
            "counts": pa.array([stats.tobytes()], pa.binary()),
            "size": pa.array([int((stats[0] > 0).sum())], pa.int64()),
            "spread": pa.array([[*_count_of_counts(stats[1]), int(stats[0].sum())]], pa.list_(pa.int64())),
        }
    )


SHARD = "kind int, shard int, hashes binary, counts binary, size long, spread array<long>"


def learn_model(docs: DataFrame, scratch: Scratch, text: str = "text", learn: str | None = None) -> Model:
    """Count the model over all texts, or over those whose column ``learn`` is true."""
    rows = (docs.where(F.col(f"`{learn}`")) if learn else docs).select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = packed.shard_bits(size // 6, PAIRS_PER_SHARD)
    pairs = rows.mapInArrow(_count_pairs(bits), "shard int, before binary, repeat binary, token binary, count binary")
    # A shard becomes one large row of pairs and at most two rows per shard of words: two shards are read together.
    counted = scratch.save(pairs.groupBy("shard").applyInArrow(_merge_pairs(bits), SHARD), "pairs", 4 << bits)
    words = counted.where(F.col("kind") == WORD).groupBy("shard").applyInArrow(_merge_words, SHARD)
    words = scratch.save(words, "words", packed.READ_TOGETHER)
    shards = words.unionByName(counted.where(F.col("kind") == PAIR))
    totals = shards.groupBy("kind").agg(F.sum("size").alias("size"), *[F.sum(F.get("spread", F.lit(i))).alias(f"n{i}") for i in range(6)])
    total = {r["kind"]: [x or 0 for x in r[1:]] for r in totals.collect()}
    types, *word_spread, tokens = total.get(WORD, [0] * 7)
    n_pairs, *pair_spread, _ = total.get(PAIR, [0] * 7)
    discounts = Discounts.of(*word_spread[:4])
    taken = float(discounts.values[1:] @ np.array([word_spread[0], word_spread[1], word_spread[4]]))
    backoff = taken / n_pairs if n_pairs else 1.0
    return Model(shards, bits, tokens, types, n_pairs, Discounts.of(*pair_spread[:4]), discounts, backoff, (counted, words))


def _ask(bits: int, turn: int):
    """The distinct words and pairs of each block, by shard, for the shards of one turn."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                before, tokens, _ = _tokens(packed.unpack_column(batch.column("text"), row))
                words = np.r_[START, tokens]
                out = {"kind": [], "shard": [], "hashes": []}
                for kind, hashes, shard in (
                    (WORD, words, _word_shard(words, bits)),
                    (PAIR, _pair_hash(before, tokens), _pair_shard(before, tokens, bits)),
                ):
                    due = shard % TURNS == turn
                    hashes, at = np.unique(hashes[due], return_index=True)
                    shard = shard[due][at]
                    order = np.argsort(shard, kind="stable")
                    hashes, shard = hashes[order], shard[order]
                    cuts = _runs(shard)
                    for a, b in zip(cuts, cuts[1:]):
                        out["kind"].append(kind)
                        out["shard"].append(int(shard[a]))
                        out["hashes"].append(packed.encode_plain(hashes[a:b]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "kind": pa.array(out["kind"], pa.int32()),
                        "shard": pa.array(out["shard"], pa.int32()),
                        "block": pa.array([batch.column("block")[row].as_py()] * len(out["kind"]), pa.int64()),
                        "hashes": pa.array(out["hashes"], pa.binary()),
                    }
                )

    return ask


def _answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """The counts of the asked hashes, zero where the shard lacks them."""
    columns = STATS if asked.num_rows and asked["kind"][0].as_py() == WORD else 1
    known, counts = np.zeros(0, np.uint64), np.zeros((columns, 0), np.int64)
    if shard.num_rows:
        known = np.frombuffer(shard["hashes"].chunk(0)[0].as_buffer(), np.uint64)
        counts = np.frombuffer(shard["counts"].chunk(0)[0].as_buffer(), np.int64).reshape(columns, -1)
    answers = []
    for hashes in asked["hashes"].to_pylist():
        hashes = packed.decode_plain(hashes)
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        found = counts[:, at] * (known[at] == hashes) if len(known) else np.zeros((columns, len(hashes)), np.int64)
        narrow = np.min_scalar_type(int(found.max(initial=0)))
        answers.append(bytes([narrow.itemsize]) + packed.encode_plain(found.ravel().astype(narrow)))
    return pa.table({"block": asked["block"], "kind": asked["kind"], "shard": asked["shard"], "counts": pa.array(answers, pa.binary())})


def _score(model: Model):
    bits, tokens_all, types, n_pairs, of_pair, of_word, backoff = model[1:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                before, tokens, first = _tokens(packed.unpack_column(batch.column("text"), row))
                pairs, at, pair = np.unique(_pair_hash(before, tokens), return_index=True, return_inverse=True)
                words = np.unique(np.r_[START, tokens])
                answers = packed.unpack_column(batch.column("answers"), row).to_pylist()

                def counts(kind: int, shard: np.ndarray) -> np.ndarray:
                    """The answers for one kind, put back into the order of the questions."""
                    parts = sorted((a["shard"], a["counts"]) for a in answers if a["kind"] == kind)
                    rows = STATS if kind == WORD else 1
                    parts = [packed.decode_plain(c[1:], f"uint{8 * c[0]}").reshape(rows, -1).astype(np.int64) for _, c in parts]
                    out = np.empty((rows, len(shard)), np.int64)
                    out[:, np.argsort(shard, kind="stable")] = np.concatenate(parts, axis=1)
                    return out

                seen = counts(PAIR, _pair_shard(before[at], tokens[at], bits))[0]
                stats = counts(WORD, _word_shard(words, bits))
                token, context = np.searchsorted(words, tokens[at]), np.searchsorted(words, before[at])
                occurs, precede, total, *after = stats
                low = backoff / (types + 1)
                if n_pairs:
                    low = low + np.maximum(precede - of_word(precede), 0) / n_pairs
                low = np.broadcast_to(low, len(words))[token]
                total, kept = total[context], sum(d * n[context] for d, n in zip(of_pair.values[1:], after))
                known = total > 0
                total = np.maximum(total, 1)
                p = np.where(known, np.maximum(seen - of_pair(seen), 0) / total + kept / total * low, low)
                base = np.log10((occurs[token] + 0.1) / (tokens_all + 0.1 * (types + 1)))
                sums = lambda values: pa.array(np.add.reduceat(values[pair], first[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        packed.unpack_column(batch.column("rest"), row),
                        pa.array(np.diff(first), pa.int64()),
                        sums((occurs[token] > 0).astype(np.int64)),
                        pa.array(np.full(len(first) - 1, tokens_all), pa.int64()),
                        sums(base),
                        sums(np.log10(p)),
                    ],
                    names=["rest", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return score


def score_documents(docs: DataFrame, text: str = "text", learn: str | None = None) -> DataFrame:
    """``docs`` without the text, plus n_tokens, n_known, train_tokens, base_score, score and perplexity.

    The model learns from the rows whose boolean column ``learn`` is true (null counts as false), or from
    all. ``score`` is the log10 probability of the text under it; ``base_score`` that of single words with
    0.1 added to every count. Null and empty texts are one end mark. Every row is scored by itself, so keys
    may repeat or be null. Input columns named like the added ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    model = learn_model(docs, scratch, text, learn)
    blocks = scratch.save(packed.pack_documents(docs, text, block_bytes=BLOCK_BYTES), "blocks", packed.READ_TOGETHER)
    turns = []
    for turn in range(TURNS):
        asked = blocks.select("block", "text").mapInArrow(_ask(model.bits, turn), "kind int, shard int, block long, hashes binary")
        found = (
            asked.groupBy("kind", "shard")
            .cogroup(model.shards.where(F.col("shard") % TURNS == turn).groupBy("kind", "shard"))
            .applyInArrow(_answer, "block long, kind int, shard int, counts binary")
        )
        turns.append(scratch.save(found, "answers"))
    for table in model.stored:  # the answers hold all that scoring needs
        scratch.drop(table)
    answers = reduce(DataFrame.unionByName, turns).groupBy("block").agg(F.collect_list(F.struct("kind", "shard", "counts")).alias("answers"))
    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = blocks.select("block", "text", "rest").join(answers, "block").select("text", "rest", "answers")
    scored = scored.mapInArrow(_score(model), packed.row_schema(blocks, added))
    scored = scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    return packed.unpack(scored, docs, text, [c.split()[0] for c in added.split(", ")] + ["perplexity"])
