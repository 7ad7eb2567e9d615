"""Near-duplicate vectors: recall against all pairs, and no link below the limit."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 150)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(260, 24))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 24)) * 0.09
    x = np.vstack([base, near, base[:20], np.tile(base[0], (300, 1)) + rng.normal(size=(300, 24)) * 0.05]).astype(np.float32)
    label = [int(v) for v in rng.integers(0, 2, len(x))]
    rows = [(i, v.tolist(), label[i], "s") for i, v in enumerate(x)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    truth = (u @ u.T >= 0.98) & (np.array(label)[:, None] == np.array(label))
    np.fill_diagonal(truth, False)
    counts = np.array([got[i].n_links for i in range(len(x))])
    assert (counts <= truth.sum(axis=1)).all() and counts.sum() >= 0.97 * truth.sum()
    assert all(r.component_id <= i and r.kept == (i == r.component_id) for i, r in got.items())
    assert np.mean([got[i].component_id == got[int(j)].component_id for i, j in np.argwhere(truth)]) > 0.97


def _two_groups(rng, size: int, others: int, width: int = 64) -> np.ndarray:
    """Two tight groups whose members are all near each other, also across the groups, among other vectors."""
    centre, aside = np.eye(width)[0], np.eye(width)[1]
    groups = [centre + side * 0.08 * aside + rng.normal(size=(size, width)) * 0.002 for side in (-1, 1)]
    return np.vstack([*groups, rng.normal(size=(others, width)) + 1.5 * centre])


@pytest.mark.parametrize("size,part_rows", [(100, 4096), (700, 4096), (300, 200)])
def test_two_tight_groups_are_one(spark, monkeypatch, size, part_rows):
    """More near vectors than a neighbour list can hold, in one task and in several."""
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    x = _two_groups(np.random.default_rng(5), size, 300)
    rows = [(i, v.tolist(), 1, "s") for i, v in enumerate(x)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, shard string")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    truth = (u @ u.T >= 0.98).sum(axis=1) - 1
    assert (truth[:2 * size] == 2 * size - 1).all()
    assert [got[i].n_links for i in range(len(x))] == truth.tolist()
    assert {got[i].component_id for i in range(2 * size)} == {0}


def test_odd_vectors(spark):
    one = [1.0, 0.0]
    rows = [(0, one, 1, ""), (1, one, 1, ""), (2, one, 2, ""), (3, one, None, ""), (4, None, 1, ""), (5, [0.0, -0.0], 1, ""),
            (6, [float("nan"), 1.0], 1, ""), (7, [None, 1.0], 1, ""), (8, [], 1, ""), (9, [2.0, -0.0], 1, ""), (None, one, 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(docs).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {0: (2, 0, True), 1: (2, 0, False), 9: (2, 0, False)}
    assert all(got[k] == (0, k, True) for k in (2, 3, 4, 5, 6, 7, 8))
    assert vectors.near_duplicates(docs.limit(0)).count() == 0
