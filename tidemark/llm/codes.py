"""Vectors compressed to a few bytes by product quantisation, with exact whole-number codebooks.

A vector is cut into equal parts; each part is replaced by the number of its nearest entry in a
small codebook. The codebooks are refined by Lloyd's algorithm. The parts of a block of vectors
are kept in cover trees: a node is a run of neighbouring points around its first point, and
cumulative sums give any node's total. If a node's centre is so much nearer to one entry than to
any other that no point within the node's radius can differ, the whole node goes to that entry.
Only the points of nodes that stay open are compared one by one.

The trees are stored once; each round of Lloyd's algorithm sends them the codebooks and gets
back one sum per entry, so neither grows with the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

SCALE = 4096  # vector components are floored to multiples of 1 / SCALE
LARGEST = 1 << 24  # scaled components beyond this are set to it, so that squares can be summed
BLOCK_BYTES = 1 << 20  # of points in the trees of one block
LEAF = 32  # nodes of so few points are not divided
NARROWER = 0.7  # a child's radius as a share of its parent's, at most


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, in whole numbers."""
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(axis=1)


class CoverTree:
    """Points in tree order; ``nodes`` holds each node's first and last place and its children."""

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray, radii: np.ndarray) -> None:
        self.points, self.order, self.nodes, self.radii = points, order, nodes, radii

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """The tree of ``points``, each node divided greedily into balls around points of its own."""
        order, size = np.arange(len(points)), (points * points).sum(axis=1)
        nodes, radii, at = [[0, len(points), 0, 0]], [], 0
        while at < len(nodes):
            start, end = nodes[at][:2]
            left = order[start:end]
            apart = size[left] - 2 * (points[left] @ points[left[0]]) + size[left[0]]
            widest = apart.max()
            radii.append(np.sqrt(float(widest)))
            if end - start > LEAF and widest > 0:
                nodes[at][2], within, balls = len(nodes), NARROWER ** 2 * float(widest), []
                while len(left):
                    near = apart <= within
                    balls.append(left[near])
                    nodes.append([start, start + len(balls[-1]), 0, 0])
                    start += len(balls[-1])
                    left = left[~near]
                    if len(left):
                        apart = size[left] - 2 * (points[left] @ points[left[0]]) + size[left[0]]
                order[end - sum(map(len, balls)):end] = np.concatenate(balls)
                nodes[at][3] = len(nodes)
            at += 1
        return cls(points[order], order, np.array(nodes), np.array(radii))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places (first, last) in tree order and the nearest entry of all points there, the first of equals."""
        found, now = [], np.zeros(1, np.int64)
        while len(now):
            start, end = self.nodes[now, 0], self.nodes[now, 1]
            apart = distances(self.points[start], entries)
            best = apart.argmin(axis=1)
            settled = self.radii[now] == 0
            if len(entries) > 1:
                two = np.sqrt(np.partition(apart, 1, axis=1)[:, :2].astype(float))
                settled |= two[:, 1] - two[:, 0] > 2 * self.radii[now] * (1 + 1e-9) + 1e-6
            else:
                settled[:] = True
            found.append((start[settled], end[settled], best[settled]))
            low, high = self.nodes[now[~settled], 2], self.nodes[now[~settled], 3]
            leaf = high == 0
            single = _spread(start[~settled][leaf], end[~settled][leaf])
            found.append((single, single + 1, distances(self.points[single], entries).argmin(axis=1)))
            now = _spread(low[~leaf], high[~leaf])
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum and the number of the points nearest to each entry."""
        start, end, best = self.assign(entries)
        sums = np.zeros((len(self.points) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=sums[1:])
        total, n = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        np.add.at(total, best, sums[end] - sums[start])
        np.add.at(n, best, end - start)
        return total, n

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every point's nearest entry and its squared distance, in the order the points came in."""
        start, end, best = self.assign(entries)
        code, error = np.zeros((2, len(self.points)), np.int64)
        code[self.order[_spread(start, end)]] = np.repeat(best, end - start)
        gap = self.points - entries[code[self.order]]
        error[self.order] = (gap * gap).sum(axis=1)
        return code, error


def _spread(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``start`` up to, not including, ``end``."""
    sizes = end - start
    return np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


TREE = pa.list_(pa.struct([("points", pa.binary()), ("order", pa.binary()), ("nodes", pa.binary()), ("radii", pa.binary())]))


def _build(length: int, parts: int):
    def run(batches):
        step = max(LEAF, BLOCK_BYTES // (4 * length))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                numbers = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
                trees = [CoverTree.build(part) for part in np.split(numbers, parts, axis=1)]
                one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                yield pa.RecordBatch.from_arrays([
                    one(batch.column("vec_id")), one(batch.column("label")),
                    pa.array([[{"points": t.points.astype(np.int32).tobytes(), "order": t.order.astype(np.int32).tobytes(),
                                "nodes": t.nodes.astype(np.int32).tobytes(), "radii": t.radii.tobytes()} for t in trees]], TREE),
                ], ["ids", "labels", "trees"])
    return run


def _trees(batch: pa.RecordBatch, width: int):
    """The cover trees of every stored block."""
    whole = lambda raw: np.frombuffer(raw, np.int32).astype(np.int64)
    for row in range(batch.num_rows):
        yield [CoverTree(whole(t["points"]).reshape(-1, width), whole(t["order"]), whole(t["nodes"]).reshape(-1, 4),
                         np.frombuffer(t["radii"])) for t in batch.column("trees")[row].as_py()]


def _totals(books: np.ndarray):
    def run(batches):
        parts, entries, width = books.shape
        total, n = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in _trees(batch, width):
                for part, tree in enumerate(trees):
                    more = tree.totals(books[part])
                    total[part] += more[0]
                    n[part] += more[1]
        at = np.arange(books.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()), pa.array(np.repeat(n.ravel(), width))], ["at", "total", "n"])
    return run


def _codes(books: np.ndarray):
    def run(batches):
        for batch in batches:
            for row, trees in enumerate(_trees(batch, books.shape[2])):
                found = [tree.codes(books[part]) for part, tree in enumerate(trees)]
                code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[row].values, batch.column("labels")[row].values,
                    pa.array([c.tobytes() for c in code], pa.binary()), pa.array(sum(e for _, e in found))],
                    ["vec_id", "label", "code", "error"])
    return run


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` (vec_id, embedding, label), and the codebooks they refer to.

    The DataFrame has ``vec_id``, ``label``, ``code`` (one byte per part, in order) and ``error``
    (squared distance to the decoded vector, in units of 1 / SCALE); the codebooks are an array of
    whole numbers by part, entry and position. Each codebook starts as that part of the first
    ``entries`` vectors by id (fewer if there are fewer) and is refined ``rounds`` times: an entry
    becomes the floored mean of the parts nearest to it, an unused one stays. A part equally near to
    several entries goes to the first.

    Left out are vectors that are NULL, hold a NULL or non-finite value, or differ in length from
    the first usable one, whose length must be a multiple of ``parts``. Components beyond 4096 are
    taken as 4096. Repeated rows get a code each; without usable vectors both results are empty.
    Other columns are not used.
    """
    vector = F.col("embedding").cast("array<double>")
    broken = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select("vec_id", "label", vector.alias("vector")).where(
        vector.isNotNull() & ~broken & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(1).collect()]
    length = len(first[0]) if first else parts
    rows = rows.where(F.size("vector") == length)
    start = [r.vector for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    numbers = np.clip(np.floor(np.array(start).reshape(-1, length) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    books = np.stack(np.split(numbers, parts, axis=1))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    blocks = cut_lineage(rows.mapInArrow(
        _build(length, parts), f"ids array<{types['vec_id']}>, labels array<{types['label']}>, "
        "trees array<struct<points: binary, order: binary, nodes: binary, radii: binary>>"), "cover-trees")
    for _ in range(rounds if start else 0):
        found = blocks.select("trees").mapInArrow(_totals(books), "at long, total long, n long").groupBy("at").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow()
        at = found.column("at").to_numpy()
        books = books.copy()
        books.reshape(-1)[at] = found.column("total").to_numpy() // found.column("n").to_numpy()
    return blocks.mapInArrow(_codes(books), f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"), books
