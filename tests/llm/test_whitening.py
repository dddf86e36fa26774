"""Whitening against a plain numpy version."""

import numpy as np
import pytest

from tillroll.llm.whitening import whiten


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((2500, 12)) @ rng.standard_normal((12, 12)) * 50).astype(np.int64) + 1000
    odd = [(-1, None), (-2, [None] * 12), (-3, [5] * 7)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<long>").repartition(7)
    rows, learned = whiten(table, 5)
    found = {r.vec_id: r.whitened for r in rows.collect()}
    assert set(found) == {*range(len(x)), -3}

    x = np.vstack([x, [5] * 7 + [0] * 5])
    assert learned.sums == x.sum(0).tolist() and learned.count == len(x)
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = np.array([found[i] for i in [*range(len(x) - 1), -3]])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.abs(got.T @ got / len(got) - np.eye(5)).max() < 1e-9 > learned.error
    assert np.allclose(learned.explained, values[:-6:-1] / values.sum())


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[float("nan"), 1.0]], [[]]])
def test_vectors_that_do_not_vary(spark, vectors):
    rows, learned = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert [r.whitened for r in rows.collect()] == [[]] * learned.count and not len(learned.variances)


def test_fewer_directions_than_entries(spark):
    table = spark.createDataFrame([(i, [float(i % 5), 1.0, 2.0 * (i % 5)]) for i in range(50)], "vec_id long, embedding array<float>")
    rows, learned = whiten(table)
    assert {len(r.whitened) for r in rows.collect()} == {1} and learned.error < 1e-9 and learned.explained[0] == pytest.approx(1)
