"""Mixing reaches its target and loses no row."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from rows import ODD, documents

from tidemark.llm import mixing


def skewed(spark):
    return documents(spark, ["one two three four"] * 1200, lambda i: "big" if i % 4 else None if i % 8 else "small")


def test_repeats_stay_under_the_limit(spark):
    got = mixing.mix(skewed(spark), max_repeats=2.0, block_tokens=100).collect()
    by = Counter(r.source for r in got)
    assert by["big"] == 900 and abs(by[None] - 300) <= 2 and abs(by["small"] - 300) <= 2
    assert {r.doc_id for r in got if r.epoch == 0} == set(range(1200))
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    first = Counter(r.source for r in sorted(got, key=lambda r: r.place)[:300])
    assert abs(first["big"] - 180) <= 30  # every stretch holds the weights


def test_entropy_target(spark):
    got = Counter(r.source for r in mixing.mix(skewed(spark), None, min_entropy=1.0, block_tokens=100).collect())
    n = sum(got.values())
    assert abs(-sum(v / n * math.log(v / n) for v in got.values()) - 1.0) < 0.02


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    got = mixing.mix(docs.union(docs)).where("epoch = 0")
    assert got.count() == 2 * len(ODD)
    assert mixing.mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="either"):
        mixing.mix(docs, None, None)


def test_the_exponent_takes_few_jobs(spark):
    sources = spark.range(1, 50).selectExpr("id * id * id tokens")
    context = spark.sparkContext
    context.setJobGroup("exponent", "search of the exponent")
    try:
        a = mixing.find_exponent(sources, max_repeats=2.0, steps=18)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert (49 ** 3) ** (1 - a) == pytest.approx(2.0, abs=1e-3)
    assert len(context.statusTracker().getJobIdsForGroup("exponent")) < 18
