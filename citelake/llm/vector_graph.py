"""Approximate nearest neighbours by cosine, on robustly pruned directed graphs.

Vectors are dealt into shards by their value. Each shard gets a graph: greedy searches from a central
vector propose neighbours for every vector, and pruning keeps a neighbour only if no kept one is much
nearer to it, which leaves long edges beside short ones. A query beam-searches the graph of every shard,
and Spark merges the shards' best. Searches run for many vectors at once in numpy. Equal vectors are one
node of the graph, so large groups of copies neither crowd a shard nor trap a search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelake.llm import packed
from citelake.scratch import Scratch

SHARD_VECTORS = 4096
QUERY_BLOCK = 1024
BATCH = 512


def beam_search(unit: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``width`` nearest nodes seen by a greedy walk, nearest first, and their distances.

    ``graph`` holds each node's neighbours, filled up with -1. Every step expands the nearest node of each
    beam that has not been expanded, until none is left.
    """
    n, rows = len(queries), np.arange(len(queries))
    nodes = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    nodes[:, 0], far[:, 0] = entry, 1 - queries @ unit[entry]
    done = np.zeros((n, width), bool)
    live = rows
    while len(live):
        open_ = np.where(done[live] | (nodes[live] < 0), np.inf, far[live])
        best = open_.argmin(axis=1)
        going = np.isfinite(open_[np.arange(len(live)), best])
        live, best = live[going], best[going]
        if not len(live):
            break
        done[live, best] = True
        found = graph[nodes[live, best]]
        distance = 1 - np.einsum("qnd,qd->qn", unit[found], queries[live], optimize=True)
        known = (found[:, :, None] == nodes[live][:, None, :]).any(axis=2)
        distance[(found < 0) | known] = np.inf
        all_nodes = np.concatenate([nodes[live], np.where(np.isfinite(distance), found, -1)], axis=1)
        all_far = np.concatenate([far[live], distance.astype(np.float32)], axis=1)
        all_done = np.concatenate([done[live], np.zeros_like(found, bool)], axis=1)
        keep = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        nodes[live], far[live], done[live] = (np.take_along_axis(x, keep, 1) for x in (all_nodes, all_far, all_done))
    return nodes, far


def prune(unit: np.ndarray, node: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Of each node's candidates (-1: none) up to ``degree``: the nearest first, without those that a kept one covers.

    A candidate is covered if ``slack`` times its distance to a kept neighbour is at most its distance to the node.
    """
    vectors = unit[candidates]
    distance = 1 - np.einsum("qnd,qd->qn", vectors, unit[node], optimize=True)
    distance[(candidates < 0) | (candidates == node[:, None])] = np.inf
    kept, rows = np.full((len(node), degree), -1), np.arange(len(node))
    for i in range(degree):
        nearest = distance.argmin(axis=1)
        some = np.isfinite(distance[rows, nearest])
        if not some.any():
            break
        kept[some, i] = candidates[rows, nearest][some]
        between = 1 - np.einsum("qnd,qd->qn", vectors, vectors[rows, nearest], optimize=True)
        distance[slack * between <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return kept


def add_back_edges(unit: np.ndarray, graph: np.ndarray, batch: np.ndarray, slack: float) -> None:
    """Give each neighbour of the batch's nodes an edge back, and prune it again.

    Nodes with many new edges take them in several rounds, so that all are considered in bounded memory.
    """
    degree = graph.shape[1]
    source, target = np.repeat(batch, degree), graph[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    sort = np.argsort(target, kind="stable")
    source, target = source[sort], target[sort]
    ends, starts, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(starts, counts)
    most = int(counts.max(initial=0))
    for first in range(0, most, 4 * degree):
        open_ends = counts > first
        back = np.full((int(open_ends.sum()), min(most - first, 4 * degree)), -1)
        now = (place >= first) & (place < first + back.shape[1])
        back[np.repeat(np.cumsum(open_ends) - 1, counts)[now], place[now] - first] = source[now]
        nodes = ends[open_ends]
        graph[nodes] = prune(unit, nodes, _unique_rows(np.concatenate([graph[nodes], back], axis=1)), degree, slack)


def build_graph(unit: np.ndarray, degree: int = 24, width: int = 48, slack: float = 1.2) -> tuple[np.ndarray, int]:
    """The pruned graph over unit vectors and its entry node; two passes, the second with the relaxed pruning."""
    n = len(unit)
    entry = int(np.argmax(unit @ unit.mean(axis=0)))
    random = np.random.default_rng(n)
    graph = random.integers(0, n, (n, degree)) if n > 1 else np.full((n, degree), -1)
    for relaxed in (1.0, slack):
        order = random.permutation(n)
        for a in range(0, n, BATCH):
            batch = order[a : a + BATCH]
            seen, _ = beam_search(unit, graph, entry, unit[batch], width)
            graph[batch] = prune(unit, batch, np.concatenate([seen, graph[batch]], axis=1), degree, relaxed)
            add_back_edges(unit, graph, batch, relaxed)
    return graph, entry


def _unique_rows(candidates: np.ndarray) -> np.ndarray:
    """Each row with its repeats replaced by -1."""
    out = np.sort(candidates, axis=1)
    out[:, 1:][out[:, 1:] == out[:, :-1]] = -1
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    longest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    vectors = vectors / longest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _index(table: pa.Table) -> pa.Table:
    vectors = _vectors(table["vector"])
    graph, entry = build_graph(_unit(vectors).astype(np.float32))
    return pa.table(
        {
            "dim": table["dim"].slice(0, 1),
            "shard": table["shard"].slice(0, 1),
            "entry": pa.array([entry], pa.int32()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "graph": pa.array([graph.astype(np.int32).tobytes()], pa.binary()),
            "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        }
    )


def _search(k: int, width: int):
    """Search one block of queries in one shard; scores are computed anew in double precision."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("dim", "entry", "vectors", "graph", "query_vectors")}
                dim = row["dim"].as_py()
                vectors = _unit(np.frombuffer(row["vectors"].as_buffer()).reshape(-1, dim))
                graph = np.frombuffer(row["graph"].as_buffer(), np.int32).reshape(len(vectors), -1)
                asked = packed.unpack_column(batch.column("query_ids"), i).to_numpy()
                queries = _unit(_vectors(packed.unpack_column(batch.column("query_vectors"), i)))
                ids = batch.column("ids")[i].as_py()
                out = ([], [], [])
                for a in range(0, len(asked), BATCH):
                    part = queries[a : a + BATCH]
                    nodes, _ = beam_search(vectors.astype(np.float32), graph, row["entry"].as_py(), part.astype(np.float32), width)
                    scores = (vectors[nodes] * part[:, None, :]).sum(axis=2)
                    scores[nodes < 0] = -np.inf
                    best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]  # one more: the query may find itself
                    for q, near in zip(range(len(part)), best):
                        for j in near[np.isfinite(scores[q, near])]:
                            for other in ids[nodes[q, j]]:
                                if other != asked[a + q]:
                                    for column, value in zip(out, (asked[a + q], other, scores[q, j])):
                                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
                    names=["query_id", "neighbour", "score"],
                )

    return search


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: not null or empty, all components finite, and one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, width: int = 64
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, the neighbour's key, score (cosine).

    ``queries`` has the columns of ``vectors``; a vector with the query's own key is no neighbour. Ties go
    to smaller keys, and fewer than ``k`` come back only where there are fewer. Vectors without a direction
    and rows without a key take no part. Vectors are compared with those of the same length.
    """
    scratch = Scratch(vectors.sparkSession, "vector-graph")

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & usable("vector")).withColumn("dim", F.size("vector"))

    # Of equal vectors the k + 1 smallest keys can be among a query's k nearest.
    order = Window.partitionBy("dim", "vector").orderBy("id")
    first = clean(vectors).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    nodes = scratch.save(first.groupBy("dim", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    shards = nodes.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = nodes.join(F.broadcast(shards), "dim").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))
    index = scratch.save(
        dealt.groupBy("dim", "shard").applyInArrow(
            _index, "dim int, shard int, entry int, vectors binary, graph binary, ids array<array<long>>"
        ),
        "index",
    )
    asked = clean(queries).distinct()
    blocks = asked.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("blocks"))
    asked = (
        asked.join(F.broadcast(blocks), "dim")
        .groupBy("dim", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("q"))
        .select("dim", F.col("q.id").alias("query_ids"), F.col("q.vector").alias("query_vectors"))
    )
    pairs = asked.join(F.broadcast(shards), "dim").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = pairs.drop("shards").join(index, ["dim", "shard"]).mapInArrow(_search(k, width), "query_id long, neighbour long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("neighbour").alias(key), "score")
