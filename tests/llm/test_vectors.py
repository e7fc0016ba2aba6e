"""Vector groups against all cosines."""

from __future__ import annotations

import numpy as np

from wayfare.llm import vector_dedup
from wayfare.llm.vector_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component long"


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 7)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((25, 16))
    x = np.concatenate((centres, centres[rng.integers(0, 6, 120)] + rng.standard_normal((120, 16)) * 0.12)).astype(np.float32)
    labels = rng.integers(0, 2, len(x))
    rows = [(int(i), v.tolist(), int(k), 1) for i, (v, k) in enumerate(zip(x, labels))]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(links, False)
    reach = np.linalg.matrix_power((links | np.eye(len(x), dtype=bool)).astype(float), 8) > 0
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(900 + i, v, 0, 1) for i, v in enumerate(odd)] + [(950, x[0].tolist(), None, 1), (None, x[0].tolist(), 0, 1)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    for i in range(len(x)):
        first = int(np.flatnonzero(reach[i])[0])
        assert found[i] == (int(links[i].sum()), first, first == i)
    assert all(found[i] == (0, i, True) for i in [*range(900, 907), 950]) and found[None] == (0, None, None)


def test_one_link_between_large_groups_joins_them(spark):
    # cos 21.565 degrees is 0.93: only the two vectors amid the crowds are near enough to link across.
    rng = np.random.default_rng(5)
    turned = lambda degrees: np.eye(64)[0] * np.cos(np.radians(degrees)) + np.eye(64)[1] * np.sin(np.radians(degrees))
    a, b = (turned(at) + rng.standard_normal((1500, 64)) * 1e-4 for at in (0, 21.7))
    x = np.concatenate((a[:750], [turned(0.1)], a[750:], b[:750], [turned(21.6)], b[750:])).astype(np.float32)
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(i, v.tolist(), 0, 1) for i, v in enumerate(x)], SCHEMA)).collect()}
    assert {r.component_id for r in got.values()} == {0}
    assert [got[i].n_links for i in (0, 750, 2251, 3001)] == [1500, 1501, 1501, 1500]


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
