"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks, one part, vector and entry at a time."""
    width = len(next(iter(vectors.values()))) // parts
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    part = lambda v, p: v[p * width:(p + 1) * width]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books, code, error = [], {i: [] for i in whole}, dict.fromkeys(whole, 0)
    for p in range(parts):
        book = [part(v, p) for v in list(whole.values())[:entries]]
        nearest = lambda v, p=p, book=book: min(range(len(book)), key=lambda e: (apart(part(v, p), book[e]), e))
        for _ in range(rounds):
            of = {i: nearest(v) for i, v in whole.items()}
            groups = [[part(whole[i], p) for i in whole if of[i] == e] for e in range(len(book))]
            book[:] = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else book[e] for e, g in enumerate(groups)]
        for i, v in whole.items():
            code[i].append(nearest(v))
            error[i] += apart(part(v, p), book[code[i][-1]])
        books.append(book)
    return code, error, books


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_codes_match_plain_rounds(spark, monkeypatch, spread):
    monkeypatch.setattr(codes, "BLOCK_BYTES", 6400)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(7, 12)) * 0.4
    x = np.vstack([centres[rng.integers(0, 7, 400)] + rng.normal(size=(400, 12)) * spread, np.tile(centres[0], (60, 1)),
                   np.round(rng.normal(size=(60, 12)))]).astype(np.float32)  # near groups, copies, ties
    vectors = {1000 - i: v.tolist() for i, v in enumerate(x)}
    rows = [(i, v, i % 3, "x", "y") for i, v in vectors.items()]
    found, books = codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=6, rounds=5)
    code, error, expected = plain(vectors, 4, 6, 5)
    assert books.tolist() == expected
    assert {r.vec_id: (list(r.code), r.error, r.label) for r in found.collect()} == {i: (code[i], error[i], i % 3) for i in code}


def test_most_nodes_are_settled_whole():
    rng = np.random.default_rng(6)
    points = (rng.integers(0, 5, 2000)[:, None] * 10_000 + rng.integers(0, 50, (2000, 4))).astype(np.int64)
    tree = codes.CoverTree.build(points)
    start, end, best = tree.assign(points[:8])
    assert sorted(tree.order) == list(range(2000)) and (end - start).sum() == 2000
    start, end, best = tree.assign(np.arange(5)[:, None] * 10_000 + np.zeros((5, 4), np.int64))
    assert len(start) < 50


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    good = [1.5, -2.0, 0.0, 1e30]
    rows = [(1, None, 1), (2, [1.0, None, 1.0, 1.0], 1), (3, [1.0, inf, 1.0, 1.0], 1), (4, [1.0, nan, 1.0, 1.0], None), (5, [], 1),
            (6, [1.0], 1), (7, good, None), (7, good, None), (8, [0.0] * 4, 2), (None, good, 2), (9, [0.0] * 8, 2)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found, books = codes.compress(docs, parts=2)
    assert sorted((r.vec_id or 0, r.label or 0, r.error) for r in found.collect()) == [(0, 2, 0), (7, 0, 0), (7, 0, 0), (8, 2, 0)]
    assert books.shape == (2, 4, 2) and books.max() == codes.LARGEST
    found, books = codes.compress(docs.where("vec_id < 6"), parts=2)
    assert found.count() == 0 and books.size == 0
