"""Connected components of a link table, and forests of links inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def forest(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect the nodes 0..n-1 as ``left``-``right`` do.

    Returns every node that has a smaller one in its component, and the
    component's smallest node.  At most n - 1 links, however many come in.
    """
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    joined = np.flatnonzero(label != np.arange(n))
    return joined, label[joined]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a long, b long).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then every node's smaller ones are.
    This halves distances, so a long chain takes a logarithmic number of
    rounds.  Each round is written to the checkpoint folder.  Returns
    ``(node, component)`` for every node with a link to another node; nulls
    and links of a node to itself add nothing.
    """
    def down(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
            .where("a > b").distinct()

    def seal(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = materialize(df)
        state = df.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        return df, tuple(state)

    edges, state = seal(down(links.where("a is not null and b is not null")))
    while state[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = edges.join(lowest, edges.b == lowest.u).select("a", F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = large.join(lowest, large.a == lowest.u) \
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")) \
            .select("e.a", "e.b")
        edges, new = seal(down(small))
        if new == state:
            break
        state = new
    tree = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return tree.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
