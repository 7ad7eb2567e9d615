"""The refresh cycle resumes from its written steps: a finished run is read back, not
recomputed, and the catch-up ends in the same table as an uninterrupted one."""

from __future__ import annotations

import os
import tempfile

from oracle import rows_of_spark
from tidemark.plans.refresh import refresh_backlog_cycles


def multiset(df):
    return sorted(rows_of_spark(df), key=repr)


def test_backlog_resumes_after_the_last_finished_run(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh_backlog_cycles(spark, sf0001, [366], work)
    first_table = os.path.join(work, "run=366", "table")
    stamp = sorted(os.listdir(first_table))
    resumed = refresh_backlog_cycles(spark, sf0001, [366, 367], work)
    assert sorted(os.listdir(first_table)) == stamp
    fresh = refresh_backlog_cycles(spark, sf0001, [366, 367], tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert multiset(resumed) == multiset(fresh)
    versions = {r[0] for r in spark.read.parquet(os.path.join(work, "feed")).select("_commit_version")
                .distinct().collect()}
    assert len(versions) == 2
    status = spark.read.parquet(os.path.join(work, "run=367", "status"))
    assert status.where("processed").count() == status.count() > 0
