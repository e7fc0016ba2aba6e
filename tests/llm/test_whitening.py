"""Whitened vectors against a plain computation with exact whole numbers."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from wayfare.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def plain(vectors: list[list[float]]) -> tuple[list[int], np.ndarray]:
    """Deviations and covariance of the grid vectors, from exact fractions."""
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = [[n * a - s for a, s in zip(v, sums)] for v in x]
    d = len(sums)
    cov = [[float(Fraction(sum(v[i] * v[j] for v in centred), n**3)) for j in range(d)] for i in range(d)]
    return [sum(a * a for a in v) for v in centred], np.array(cov)


def test_whitened_vectors_equal_a_plain_computation(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(60, 5)) * [1, 2, 0.5, 3, 1]).tolist()
    vectors += [vectors[0]] * 40  # a group of copies
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf"), 0.0, 0.0, 0.0, 0.0]), (904, []), (905, [1.0, 2.0])]
    rows = [(i, v, "n") for i, v in enumerate(vectors)] + [(i, v, "n") for i, v in odd]
    got = whiten(spark.createDataFrame(rows, SCHEMA), components=3).collect()
    deviations, cov = plain(vectors)
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(100) for c in (1, 2, 3)]
    assert all(r.n == 100 and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9 for r in got)
    values, axes = np.linalg.eigh(cov)
    for c in (1, 2, 3):
        e, axis = values[-c], axes[:, -c]
        mine = {r.vec_id: r for r in got if r.component == c}
        x = np.floor(64 * np.array(vectors, np.float32).astype(float))
        expected = (x - x.mean(axis=0)) @ axis / math.sqrt(e)
        white = np.array([mine[i].whitened for i in range(100)])
        assert min(abs(white - expected).max(), abs(white + expected).max()) < 1e-8
        assert abs(mine[0].explained - e / np.trace(cov)) < 1e-12


def test_copies_can_count_once(spark):
    rows = [(1, [0.0], ""), (2, [1.0], "")] + [(i, [1.0], "") for i in range(3, 10)]
    once = whiten(spark.createDataFrame(rows, SCHEMA), count_copies=False).collect()
    assert len(once) == 9 and {r.n for r in once} == {2} and {abs(r.whitened) for r in once} == {1.0}


def test_vectors_that_do_not_vary(spark):
    rows = [(1, [0.5, 0.5], ""), (1, [0.5, 0.5], ""), (None, [0.5, 0.5], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in got)
    empty = whiten(spark.createDataFrame([(1, None, "")], SCHEMA))
    assert empty.collect() == [] and empty.columns[:2] == ["vec_id", "component"]


def test_large_counts_do_not_round():
    from wayfare.llm.whitening import Whitening

    n = 3_000_000_000
    fit = Whitening(n, np.array([n * 1_000_001 + 5]), np.ones((1, 1)), np.ones(1), np.ones(1))
    assert fit.deviations(np.array([[1_000_001], [1_000_002], [1_000_005]])).to_pylist() == [25, (n - 5) ** 2, None]
