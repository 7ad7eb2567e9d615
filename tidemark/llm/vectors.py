"""Near-duplicate vectors through a robust-pruned flat graph.

Vectors are dealt to the shards of their nearest centroids, so neighbouring shards overlap.
Each shard links its vectors to a few near ones in different directions; the neighbour lists
of all shards are united. A search starts at the shard's medoid, walks greedily to the query
and then spreads over everything near it. Only cosines computed in double precision count.

Each shard audits its searches: for a part of its vectors it compares what was found with all
that there is, and where a link is missing, the shard is compared in full, block by block. A
shard with very many vectors is cut into parts, and every two parts are searched by a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import cut_lineage

SHARD_ROWS = 1000
MAX_CENTROIDS = 16384  # the bounded sample that the shards are fitted on
OVERLAP, MARGIN = 8, 0.1  # a vector joins at most so many shards, all about as near as its nearest
APART = 0.9  # centroids of a label have a smaller cosine than this
POOL, DEGREE, BEAM = 48, 16, 12
PART_ROWS = 4096  # a task takes two parts of a large shard, each of about so many vectors
AUDITED = 8  # of so many searches one is audited
BLOCK = 512
SPREAD = 0.02  # how far below the limit a vector may lie and still lead on


def _unit(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(size, -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _spread_out(x: np.ndarray) -> np.ndarray:
    """``x`` without rows close to an earlier one kept, so that a large group of near copies has one centroid."""
    left, kept = np.ones(len(x), bool), []
    while left.any():
        kept.append(int(left.argmax()))
        left &= x @ x[kept[-1]] < APART
        left[kept[-1]] = False
    return x[kept]


def _assign(centroids: dict[int, np.ndarray]):
    """Each vector once per shard: its nearest centroid of the same label and others within ``MARGIN`` of it."""
    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            labels, out = table.column("label").to_numpy(), []
            for label in np.unique(labels):
                rows = np.flatnonzero(labels == label)
                x = _unit(table.column("vector").take(pa.array(rows)), len(rows))
                sims = x @ centroids[int(label)].T
                near = np.argsort(-sims, axis=1, kind="stable")[:, :OVERLAP]
                sims = np.take_along_axis(sims, near, axis=1)
                for k in range(near.shape[1]):
                    joins = sims[:, k] >= sims[:, 0] - MARGIN
                    out.append((rows[joins], near[joins, k], k == 0))
            for rows, shard, home in out:
                part = table.take(pa.array(rows))
                yield from part.append_column("shard", pa.array(shard.astype(np.int32))).append_column(
                    "home", pa.array(np.full(len(rows), home))).combine_chunks().to_batches()
    return run


def neighbours(x: np.ndarray) -> list[np.ndarray]:
    """Pruned neighbour lists: a candidate goes if a chosen neighbour is clearly nearer to it."""
    out = []
    for at in range(0, len(x), BLOCK):
        sims = x[at:at + BLOCK] @ x.T
        sims[np.arange(len(sims)), at + np.arange(len(sims))] = -2
        pool = np.argpartition(-sims, min(POOL, len(x) - 1), axis=1)[:, :POOL] if len(x) > POOL else np.tile(np.arange(len(x)), (len(sims), 1))
        for row, candidates in enumerate(pool):
            own = sims[row, candidates]
            order = np.argsort(-own, kind="stable")
            candidates, away = candidates[order], 1 - own[order]
            between = 1 - x[candidates] @ x[candidates].T
            left, chosen = away < 3, []
            while left.any() and len(chosen) < DEGREE:
                best = int(left.argmax())
                chosen.append(candidates[best])
                left &= 1.2 * between[best] > away
                left[best] = False
            out.append(np.array(chosen, np.int64))
    return out


def _graph(table: pa.Table) -> pa.Table:
    ids = table.column("id").to_numpy()
    lists = neighbours(_unit(table.column("vector"), len(ids)))
    return pa.table({"id": ids, "near": pa.array([ids[n] for n in lists], pa.list_(pa.int64()))})


def search(x: np.ndarray, lists: list[np.ndarray], start: int, query: int, least: float) -> np.ndarray:
    """Rows of ``x`` whose cosine with row ``query`` is ``least`` or more, as far as the graph leads there."""
    sims = np.full(len(x), -2.0)
    done = np.zeros(len(x), bool)
    now = np.array([start, *lists[query]])
    sims[now] = x[now] @ x[query]
    while True:
        seen = np.flatnonzero(sims > -2)
        best = seen[np.argsort(-sims[seen], kind="stable")[:BEAM]]
        now = np.union1d(best, seen[sims[seen] >= least - SPREAD])
        now = now[~done[now]]
        if not len(now):
            found = np.flatnonzero(sims >= least)
            return found[found != query]
        done[now] = True
        reached = np.unique(np.concatenate([lists[i] for i in now]))
        reached = reached[sims[reached] == -2]
        sims[reached] = x[reached] @ x[query]


def _all_near(x: np.ndarray, rows: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``x`` lie near each of ``rows``, by comparing them all."""
    near = x[rows] @ x.T >= least
    near[np.arange(len(rows)), rows] = False
    return near


def linked_rows(x: np.ndarray, lists: list[np.ndarray], home: np.ndarray, least: float) -> np.ndarray:
    """A row of flags for each row of ``x``: the rows linked with it, for rows that are at ``home`` here."""
    near = np.zeros((len(x), len(x)), bool)
    medoid = int((x @ x.mean(axis=0)).argmax())
    for i in np.flatnonzero(home):
        near[i, search(x, lists, medoid, i, least)] = True
    near |= near.T & home[:, None]  # what one of two finds holds for both
    audited = np.flatnonzero(home & (np.random.default_rng(len(x)).random(len(x)) * AUDITED < 1))
    if (_all_near(x, audited, least) & ~near[audited]).any():
        for at in range(0, len(x), BLOCK):
            rows = np.arange(at, min(at + BLOCK, len(x)))
            near[rows] |= _all_near(x, rows, least) & home[rows, None]
    return near


def _least_reached(near: np.ndarray) -> np.ndarray:
    """For each row the least row that links lead to, itself included."""
    root, before = np.arange(len(near)), None
    while before is None or (root != before).any():
        before = root.copy()
        for at in range(0, len(near), BLOCK):
            either = near[at:at + BLOCK] | near[:, at:at + BLOCK].T
            root[at:at + BLOCK] = np.minimum(root[at:at + BLOCK], np.where(either, root, len(near)).min(axis=1))
        root = root[root]
    return root


def _search(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, sizes, part = (table.column(c).to_numpy() for c in ("id", "copies", "part"))
        x = _unit(table.column("vector"), len(ids))
        lists = []
        for near in table.column("near").to_pylist():  # neighbours from other shards lie elsewhere
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            lists.append(at[ids[at] == near])
        back = [[] for _ in ids]
        for i, near in enumerate(lists):
            for j in near.tolist():
                back[j].append(i)
        lists = [np.union1d(a, np.array(b, np.int64)) for a, b in zip(lists, back, strict=True)]
        # Every vector is searched for in the shard of its nearest centroid only.
        near = linked_rows(x, lists, table.column("home").to_numpy(), least)
        root = _least_reached(near)
        if part.min() < part.max():  # links within a part are counted by the part's own task
            near &= part[:, None] != part
        return pa.table({"id": ids, "home": table.column("home"), "linked": near @ sizes, "root": ids[root]})
    return run


def _in_parts(members: DataFrame) -> DataFrame:
    """``members`` once for each task that takes them: ``low`` and ``high`` are the two parts of the shard it compares."""
    large = members.groupBy("label", "shard").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).where("parts > 1")
    numbered = members.join(large, ["label", "shard"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return numbered.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): ``n_links``, ``component_id``, ``kept``.

    Vectors of one label are linked when their cosine is ``least`` or more and the search, or
    the full comparison that follows a search with gaps, finds them. Equal vectors count as found and are searched for once. Rows with a NULL label, and
    vectors that are NULL, empty, zero or hold a NULL or non-finite value, are linked with
    nothing. All vectors of a label must have one length. Other columns are not used.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda v: v + F.lit(0.0))))
    classes = cut_lineage(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    total = classes.count()
    share = min(1.0, 1 / SHARD_ROWS, MAX_CENTROIDS / max(total, 1))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    first = classes.groupBy("label").agg(F.min("id").alias("id"))  # every label has a centroid
    sample = classes.where(drawn).unionByName(classes.join(first, ["label", "id"])).dropDuplicates(["label", "id"])
    centroids: dict[int, list] = {}
    for r in sample.orderBy("id").select("label", "vector").collect():
        centroids.setdefault(r.label, []).append(r.vector)
    units = {k: _spread_out(np.array(v) / np.linalg.norm(v, axis=1, keepdims=True)) for k, v in centroids.items()}
    schema = "label long, vector array<double>, id long, copies long"
    members = cut_lineage(classes.select("label", "vector", "id", "copies").mapInArrow(
        _assign(units), f"{schema}, shard int, home boolean"), "shard-members")
    members, task = _in_parts(members), ["label", "shard", "low", "high"]
    lists = members.groupBy(*task).applyInArrow(_graph, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = cut_lineage(members.join(united, "id").groupBy(*task).applyInArrow(
        _search(least), "id long, home boolean, linked long, root long"), "vector-links")
    linked = found.where("home").groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.join(linked, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.col("linked") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
