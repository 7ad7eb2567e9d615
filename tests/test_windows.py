"""The blocked window helpers equal plain whole-key computations, with block sizes small
enough that every key crosses many block boundaries, and with one key holding a third
of all rows."""

from __future__ import annotations

import random
from collections import defaultdict

from tidemark.operators.windows import dense_numbers, over_earlier, position_and_next, previous_source_value


def hot_rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rnd.randint(2, 40)
        version = rnd.randint(1, 400)
        rows.append((key, version, rnd.randint(0, 3), version * 10 + rnd.randint(0, 2)))
    return rows


SCHEMA = "k long, v long, t int, ts long"


def test_position_and_next_matches_whole_key_order(spark):
    rows = hot_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = position_and_next(df, "k", ["v", "ts", "t"], "ts", "pos", "nxt", block_of="v", block_rows=20).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    expected = set()
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[3], r[2]))
        for i, r in enumerate(items):
            nxt = items[i + 1][3] if i + 1 < len(items) else None
            expected.add((r, i + 1, nxt))
    assert {((r.k, r.v, r.t, r.ts), r.pos, r.nxt) for r in got} == expected


def test_previous_source_value_matches_whole_key_scan(spark):
    rows = [(k, v, t, ts, t % 2 == 0) for k, v, t, ts in hot_rows(seed=11)]
    df = spark.createDataFrame(rows, SCHEMA + ", src boolean")
    got = previous_source_value(df, "k", ["v", "t", "ts"], "ts", "src", "prev", block_of="v",
                                block_rows=20).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    expected = set()
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2], r[3]))
        last = None
        for r in items:
            expected.add((r[:4], last))
            if r[4]:
                last = r[3]
    assert {((r.k, r.v, r.t, r.ts), r.prev) for r in got} == expected


def test_dense_numbers_is_a_dense_global_rank(spark):
    rows = sorted(set((v, k, t) for k, v, t, _ in hot_rows(seed=5)))
    df = spark.createDataFrame([(k, v, t) for v, k, t in rows], "k long, v long, t int").repartition(7)
    got = dense_numbers(df, ["v", "k"], "n", tiebreak=["t"], offset=100).collect()
    assert {(r.v, r.k, r.t): r.n for r in got} == {row: 101 + i for i, row in enumerate(rows)}


def test_plain_and_blocked_paths_agree(spark):
    df = spark.createDataFrame(hot_rows(seed=3), SCHEMA)
    blocked = position_and_next(df, "k", ["v", "ts", "t"], "ts", "pos", "nxt", block_of="v", block_rows=20)
    plain = position_and_next(df, "k", ["v", "ts", "t"], "ts", "pos", "nxt", block_of="v")
    assert sorted(map(tuple, blocked.collect())) == sorted(map(tuple, plain.collect()))


def test_dense_numbers_across_version_groups(spark):
    versions = [1, 4095, 4096, 4097, 8191, 8192, 12000, 50000]
    rows = sorted((v, k, 0) for v in versions for k in range(1, 4))
    df = spark.createDataFrame([(k, v, t) for v, k, t in rows], "k long, v long, t int").repartition(5)
    got = dense_numbers(df, ["v", "k"], "n", tiebreak=["t"], offset=7).collect()
    assert {(r.v, r.k, r.t): r.n for r in got} == {row: 8 + i for i, row in enumerate(rows)}


def test_over_earlier_is_a_running_extreme(spark):
    rnd = random.Random(9)
    rows = [(v, rnd.randint(0, 1000) if rnd.random() < 0.8 else None) for v in rnd.sample(range(-300, 300), 200)]
    df = spark.createDataFrame([*rows, (None, 5000)], "v long, x long")
    for largest, pick in ((True, max), (False, min)):
        got = {r.v: r.out for r in over_earlier(df, df.v, "x", "out", largest, width=7).collect()}
        assert got == {v: pick((x for w, x in rows if w < v and x is not None), default=None) for v, _ in rows}
