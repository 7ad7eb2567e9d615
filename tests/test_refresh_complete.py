"""A refresh loses nothing: every changed key is in the feed or among the rejects, and the
history catches up with all versions it had not seen. Half-written steps are redone."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from oracle import rows_of_spark
from pyspark.sql import functions as F

from tidemark.operators import scd2
from tidemark.operators.ledger import ask
from tidemark.operators.feed import max_version
from tidemark.plans.refresh import refresh_cycle
from tidemark.sources.tables import read_table, replace_version

KEY = "core_feature_id"


def cycle(spark, root, work):
    tables = {n: read_table(spark, root, n) for n in ("features", "raw_responses", "feature_history", "change_feed")}
    version = max_version(tables["change_feed"]) + 1
    result = refresh_cycle(spark, tables["features"], tables["raw_responses"].where("run_id = 366"),
                           tables["feature_history"], version, f"{work}/run", f"{work}/feed", tables["change_feed"])
    return tables, version, result


def test_changes_and_history_are_complete(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables, version, result = cycle(spark, odd, work)
    kinds = {r[0] for r in result.changes.select("_change_type").distinct().collect()}
    assert kinds == {"update_preimage", "update_postimage"}
    old, new = tables["features"], result.table
    changed = {r[0] for r in new.exceptAll(old).select(KEY).collect()}
    told = {r[0] for r in result.changes.select(KEY).collect()}
    rejected = {r[0] for r in spark.read.parquet(f"{work}/run/rejected").select(KEY).collect()}
    assert changed and changed <= told | rejected and not told & rejected
    feed = tables["change_feed"]
    added = result.changes.withColumn("arrived_at", F.col("_commit_timestamp")).select(*feed.columns)
    expected = scd2.apply_changes(tables["feature_history"], feed.unionByName(added))
    assert sorted(rows_of_spark(result.history), key=repr) == sorted(rows_of_spark(expected), key=repr)
    assert scd2.apply_changes(result.history, feed.unionByName(added)).count() == result.history.count()


def test_half_written_step_is_redone(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, version, first = cycle(spark, odd, work)
    rows = first.table.count()
    for folder in ("run/table", f"feed/_commit_version={version}"):
        spark.createDataFrame([], first.table.schema).write.mode("overwrite").parquet(f"{work}/{folder}")
        os.remove(f"{work}/{folder}/_SUCCESS")
    _, _, again = cycle(spark, odd, work)
    assert again.table.count() == rows
    assert spark.read.parquet(f"{work}/feed").count() == again.changes.count() > 0


def test_replaced_version_is_there_once(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, 7)], f"{KEY} long, _commit_version long")
    replace_version(rows, path, 7)
    replace_version(rows, path, 7)
    replace_version(rows.limit(0), path, 8)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 7)]


def test_empty_work_list(spark):
    prompts = spark.createDataFrame([], f"{KEY} long, prompt string")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert ask(prompts, None, work, 1, datetime(2026, 1, 1)).count() == 0
