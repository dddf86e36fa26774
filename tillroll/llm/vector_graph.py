"""Nearest neighbours by inner product over pruned proximity graphs.

The vectors are dealt into shards by a hash of their id, and every shard gets a
directed graph.  A greedy search for each vector proposes its neighbours; going
from near to far, a proposal is dropped if one already taken is closer to it by
a factor ``ALPHA``, which keeps edges that lead in different directions.  A
query walks the graph of each shard with a beam of the best vectors seen so far,
and the shards' best are merged.

Equal vectors of a shard are one vertex with a list of ids: as vertices of their
own they would prune each other away.

A further coordinate makes all vectors of a shard equally long, so that the
nearest ones are those with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import deal, runs
from tillroll.llm.vectors import one_per_id, usable, widen
from tillroll.session import materialize

SHARD = 32768
DEGREE = 32
ALPHA = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 160
# Vectors of a shard, spread at random, from the best of which a walk sets out.
ENTRIES = 256
# Vertices of the beam whose edges are followed in one step.
WIDTH = 4
# Queries that walk at once.
TOGETHER = 1024
QUERY_BLOCK = 8192


def walk(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search: the ``beam`` nearest points found for each query, nearest
    first, and their squared distances up to a constant of the query."""
    n, rows = len(points), np.arange(len(queries))[:, None]
    lengths = (points * points).sum(1)
    seen = np.zeros((len(queries), n + 1), bool)  # point n stands for "none"
    starts = np.arange(min(ENTRIES, n))  # points are in random order
    far = lengths[starts] - 2 * (queries @ points[starts].T)
    seen[:, starts] = True
    ids = np.full((len(queries), beam), n)
    distance = np.full((len(queries), beam), np.inf, np.float32)
    best = np.argsort(far, 1)[:, :beam]
    ids[:, :best.shape[1]], distance[:, :best.shape[1]] = starts[best], far[rows, best]
    done = ids == n
    while True:
        next_at = np.argsort(done, 1, kind="stable")[:, :WIDTH]  # nearest not yet followed
        fresh = ~done[rows, next_at]
        if not fresh.any():
            return ids, distance
        done[rows, next_at] = True
        near = graph[np.where(fresh, ids[rows, next_at], n)].reshape(len(queries), -1)
        near = np.where(seen[rows, near], n, near)
        near.sort(1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        seen[rows, near] = True
        vectors = points[np.minimum(near, n - 1)]
        far = lengths[np.minimum(near, n - 1)] - 2 * np.matmul(vectors, queries[:, :, None])[:, :, 0]
        far[near == n] = np.inf
        ids, distance = np.concatenate([ids, near], 1), np.concatenate([distance, far], 1)
        done = np.concatenate([done, near == n], 1)
        keep = np.argsort(distance, 1, kind="stable")[:, :beam]
        ids, distance, done = ids[rows, keep], distance[rows, keep], done[rows, keep]


def prune(points: np.ndarray, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Edges of ``owners``, chosen from ``proposed`` points (n for none)."""
    n, rows = len(points), np.arange(len(owners))
    proposed = np.sort(np.where(proposed == owners[:, None], n, proposed), 1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = n
    vectors = points[np.minimum(proposed, n - 1)]
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    own = points[owners]
    distance = squares + (own * own).sum(1)[:, None] - 2 * np.matmul(vectors, own[:, :, None])[:, :, 0]
    left = np.where(proposed == n, np.inf, distance)
    edges = np.full((len(owners), DEGREE), n)
    for k in range(DEGREE):
        best = left.argmin(1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        edges[some, k] = proposed[rows, best][some]
        left[ALPHA * ALPHA * between[rows, best] <= distance] = np.inf
        left[rows, best] = np.inf
    return edges


def build(points: np.ndarray) -> np.ndarray:
    """Out-edges of every point (rows of ``DEGREE``, padded with len(points)),
    with a last row of none.  ``points`` must be in random order."""
    n = len(points)
    graph = np.full((n + 1, DEGREE), n)
    graph[:n] = np.random.default_rng(0).integers(0, n, (n, DEGREE))
    for start in range(0, n, TOGETHER):
        batch = np.arange(start, min(start + TOGETHER, n))
        found, _ = walk(points, graph, points[batch], BUILD_BEAM)
        graph[batch] = prune(points, batch, np.concatenate([found, graph[batch]], 1))
        # Edges back: the nearest of the new ones join the old before pruning.
        source, target = np.repeat(batch, DEGREE), graph[batch].ravel()
        source, target = source[target < n], target[target < n]
        gap = points[source] - points[target]
        order = np.lexsort(((gap * gap).sum(1), target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        owners, slot = np.unique(target, return_inverse=True)
        back = np.full((len(owners), BUILD_BEAM), n)
        back[slot[place < BUILD_BEAM], place[place < BUILD_BEAM]] = source[place < BUILD_BEAM]
        for part in range(0, len(owners), TOGETHER):
            some = owners[part:part + TOGETHER]
            graph[some] = prune(points, some, np.concatenate([back[part:part + TOGETHER], graph[some]], 1))
    return graph


def _level(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with a coordinate that makes them equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``vectors`` in random order, the ids of each one after the
    other, ascending, and where each one's begin (with the end of the last)."""
    order = np.argsort(ids)
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order] + np.float32(0))  # -0 becomes 0
    _, first, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
    shuffled = np.random.default_rng(0).permutation(np.argsort(first))
    group = np.argsort(shuffled)[group]
    starts = np.concatenate([[0], np.cumsum(np.bincount(group))])
    return ids[np.argsort(group, kind="stable")], starts, vectors[first[shuffled]]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in runs(batches, "shard"):
        ids, vectors = usable(shard.column("vec_id"), shard.column("embedding"))
        if not len(ids):
            continue
        ids, starts, vectors = _distinct(ids, vectors)
        graph = build(_level(vectors)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            shard.column("shard").chunk(0).slice(0, 1),
            *(pa.array([x.tobytes()], pa.binary()) for x in (ids, starts, vectors, graph))], ["shard", "ids", "starts", "vectors", "graph"])


def build_index(embeddings: DataFrame, shard: int = SHARD) -> tuple[DataFrame, int]:
    """One row per shard with its ids, different vectors and graph, and the number of shards.

    Rows without an id are left out; of rows with the same id the smallest vector counts.
    """
    rows = materialize(one_per_id(embeddings))
    shards = max(1, -(-rows.count() // shard))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return materialize(deal(rows, "shard").mapInArrow(_index, "shard long, ids binary, starts binary, vectors binary, graph binary")), shards


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for task in runs(batches, "task"):
        index, rest = task.filter(pc.is_valid(task.column("ids"))), task.filter(pc.is_null(task.column("ids")))
        asked, queries = usable(rest.column("query_id"), rest.column("query"))
        if not index.num_rows or not len(asked):
            continue
        ids, starts, vectors, graph = (np.frombuffer(index.column(c)[0].as_py(), t)
                               for c, t in (("ids", np.int64), ("starts", np.int64), ("vectors", np.float32), ("graph", np.int32)))
        vectors, graph = vectors.reshape(len(starts) - 1, -1), graph.reshape(-1, DEGREE)
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = widen(vectors, width), widen(queries, width)
        points = _level(vectors)
        for start in range(0, len(asked), TOGETHER):
            part, own = queries[start:start + TOGETHER], asked[start:start + TOGETHER]
            found, _ = walk(points, graph, np.column_stack([part, np.zeros(len(part), np.float32)]), max(SEARCH_BEAM, k + 1))
            row, at = np.nonzero(found < len(vectors))
            vec = found[row, at]
            score = np.einsum("ij,ij->i", part[row].astype(np.float64), vectors[vec].astype(np.float64))
            # The smallest ids of each vertex; one more than k, as the query may be among them.
            copies = np.minimum(starts[vec + 1] - starts[vec], k + 1)
            place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row, vec, score = np.repeat(row, copies), ids[np.repeat(starts[vec], copies) + place], np.repeat(score, copies)
            other = vec != own[row]
            row, vec, score = row[other], vec[other], score[other]
            order = np.lexsort((vec, -score, row))
            row, vec, score = row[order], vec[order], score[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < k
            yield pa.RecordBatch.from_arrays([pa.array(own[row[top]]), pa.array(vec[top]), pa.array(score[top])],
                                             ["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, index: DataFrame, shards: int, k: int) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each of ``queries``.

    ``queries`` has ``vec_id`` and ``embedding``, treated as in ``build_index``;
    a vector is not its own neighbour.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the inner product in double precision; equal scores go to the
    smaller id.  Queries that can't be compared (null, zero or non-finite
    vectors) have no rows.
    """
    queries = materialize(one_per_id(queries))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    over = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("shard", over(shards)).select(
        (F.col("shard") * blocks + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).alias("task"),
        F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<float>").alias("query"))
    tasks = index.withColumn("block", over(blocks)).select(
        (F.col("shard") * blocks + F.col("block")).alias("task"), "ids", "starts", "vectors", "graph")
    found = deal(asked.unionByName(tasks, allowMissingColumns=True), "task") \
        .mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
