"""Values meet the ranges that hold them, however wide these are."""

from __future__ import annotations

import random
from tidemark.plans.feed_jobs import run_versions


def test_runs_that_span_billions_of_versions(spark):
    feed = spark.createDataFrame([(5,), (5,), (6_000_000_000,), (9_000_000_000,)], "_commit_version long")
    runs = spark.createDataFrame([(1, 1, 7_000_000_000), (1, 1, 10), (2, 6_000_000_000, 9_000_000_000)],
                                 "run_id long, first_version long, last_version long")
    assert sorted(map(tuple, run_versions(feed, runs).collect())) == [(1, 5), (1, 6_000_000_000), (2, 6_000_000_000), (2, 9_000_000_000)]
