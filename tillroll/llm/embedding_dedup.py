"""Near-duplicate embeddings by cosine similarity, all rows against all.

Rows are dealt into tiles of bounded size and every two tiles are compared in
one task.  Vectors are quantised to 8-bit integers, whose products are exact in
single precision and quick; each vector's own quantisation error bounds how far
a product can be off.  Only pairs that this leaves in doubt are computed again
from the full vectors in double precision.

A task returns link counts and a forest that connects what it has linked, so a
large group of copies never becomes a list of pairs.  The work is quadratic in
the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, forest
from tillroll.llm.groups import deal, runs
from tillroll.llm.vectors import one_per_id, usable, widen
from tillroll.session import materialize

COSINE = 0.9
TILE = 16384
# Rows of a tile that are multiplied at once.
STRIP = 256
# Pairs recomputed at once.
DOUBTS = 1 << 16


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in runs(batches, "tile"):
        ids, vectors = usable(tile.column("vec_id"), tile.column("embedding"))
        yield pa.RecordBatch.from_arrays([
            tile.column("tile").chunk(0).slice(0, 1), pa.array([ids.tobytes()], pa.binary()),
            pa.array([vectors.tobytes()], pa.binary())], ["tile", "ids", "vectors"])


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit codes, the size of a code's unit and the length
    of what quantising has cut off, per vector."""
    unit = vectors.astype(np.float64)
    unit /= np.abs(unit).max(1, keepdims=True)  # keeps the squares of extreme components in range
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    step = np.abs(unit).max(1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return unit, codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1)


def links(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and of ``b`` whose cosine is at least ``cosine``, strip by strip of ``a``."""
    unit_a, codes_a, step_a, error_a = quantise(a)
    unit_b, codes_b, step_b, error_b = quantise(b)
    # For unit vectors x, y with errors e, f: |xy - x'y'| <= |e| + |f| + |e||f|.
    most = error_b.max() + 1e-5
    least = ((cosine - error_a - most - error_a * most) / step_a).astype(np.float32)
    columns = codes_b.astype(np.float32).T
    for start in range(0, len(a), STRIP):
        rough = codes_a[start:start + STRIP].astype(np.float32) @ columns
        rough *= step_b.astype(np.float32)
        left, right = np.nonzero(rough >= least[start:start + STRIP, None])
        near = rough[left, right] * step_a[start + left]
        left += start
        bound = error_a[left] + error_b[right] + error_a[left] * error_b[right] + 1e-5
        linked = near - bound >= cosine
        doubt = np.flatnonzero(~linked & (near + bound >= cosine))
        for first in range(0, len(doubt), DOUBTS):
            at = doubt[first:first + DOUBTS]
            linked[at] = np.einsum("ij,ij->i", unit_a[left[at]], unit_b[right[at]]) >= cosine
        yield left[linked], right[linked]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for pair in runs(batches, "pair"):
        ids = [np.frombuffer(x, np.int64) for x in pair.column("ids").to_pylist()]
        own = pair.column("own")[0].as_py()  # a tile and itself
        if len(ids) < 2 - own or not all(map(len, ids)):
            continue
        tiles = [np.frombuffer(x, np.float32).reshape(len(i), -1) for i, x in zip(ids, pair.column("vectors").to_pylist())]
        width = max(t.shape[1] for t in tiles)
        both = np.concatenate(ids)
        order = np.argsort(both)
        rank = np.argsort(order)
        counts, joined = np.zeros(len(both), np.int64), []
        for left, right in links(widen(tiles[0], width), widen(tiles[-1], width), cosine):
            if own:
                left, right = left[left < right], right[left < right]
            else:
                right = right + len(ids[0])
            counts += np.bincount(left, minlength=len(both)) + np.bincount(right, minlength=len(both))
            joined.append(forest(len(both), rank[left], rank[right]))
        node, root = forest(len(both), *(np.concatenate(side) for side in zip(*joined)))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([both[some], both[order[node]]])),
            pa.array([None] * len(some) + both[order[root]].tolist(), pa.int64()),
            pa.array(np.concatenate([counts[some], np.zeros(len(node), np.int64)]))], ["a", "b", "n"])


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """Link counts and groups of vectors with a cosine of at least ``cosine``.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding`` (array of float);
    other columns are ignored.  Rows without an id are left out, and of rows with
    the same id the smallest vector counts.  Returns one row per id:
    ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether it is that one).  A vector that is null, zero or holds
    a null or non-finite component links with nothing.
    """
    rows = materialize(one_per_id(embeddings))
    tiles = max(1, -(-rows.count() // tile))
    packed = materialize(deal(rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles))), "tile")
                         .mapInArrow(_pack, "tile long, ids binary, vectors binary"))
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    pairs = packed.withColumn("other", other).select(
        (F.least("tile", "other") * tiles + F.greatest("tile", "other")).alias("pair"),
        (F.col("tile") == F.col("other")).alias("own"), "ids", "vectors")
    found = materialize(deal(pairs, "pair").mapInArrow(partial(_compare, cosine=cosine), "a long, b long, n long"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    parts = connected_components(found.select("a", "b"))
    return rows.select("vec_id").join(counts, F.col("vec_id") == F.col("a"), "left") \
        .join(parts, F.col("vec_id") == F.col("node"), "left") \
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
