"""A full cycle with a provider: each key is called once, answers are stored before
use, and a restart reuses them without calling again. The answers are made up here."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.plans.refresh import refresh_with_provider, resume_run
from tidemark.sources.tables import read_table


def answer_files(ledger):
    return [name for _, _, names in os.walk(ledger) for name in names if name.endswith(".json")]


def test_cycle_with_provider_calls_once_and_restarts_without_calls(spark, sf0001):
    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def provider():
        def call(row, timeout_s, options):
            open(os.path.join(calls, f"{row['core_feature_id']}-{os.getpid()}-{id(row)}"), "w").close()
            assert options["max_tokens"] == 1024 and options["max_searches"] == 5
            if row["core_feature_id"] % 2:
                return [{"type": "text", "text": "No new updates found."}]
            return [{"type": "text", "text": f"Made-up update for {row['core_feature_id']}"}]
        return call

    features = read_table(spark, sf0001, "features")
    history = read_table(spark, sf0001, "feature_history")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime(2026, 1, 3, 3)
    first = refresh_with_provider(spark, features, history, provider, 368, 5000, at, f"{work}/run", f"{work}/feed")
    keys = features.where(F.col("core_feature_id").isNotNull()).select("core_feature_id").distinct().count()
    assert len(os.listdir(calls)) == keys
    again = refresh_with_provider(spark, features, history, provider, 368, 5000, at, f"{work}/run", f"{work}/feed")
    assert first.status.where("calls = 1").count() == keys
    assert len(answer_files(f"{work}/run/ledger")) < keys / 2
    assert len(os.listdir(calls)) == keys
    assert sorted(map(tuple, first.table.collect()), key=repr) == sorted(map(tuple, again.table.collect()), key=repr)
    updated = first.table.where(F.col("core_feature_news").startswith("Made-up update")).select("core_feature_id")
    assert updated.count() > 0
    assert updated.where(F.col("core_feature_id") % 2 == 1).count() == 0
    assert first.history.where("is_current AND core_feature_news LIKE 'Made-up update%'").count() > 0


def test_a_resumed_run_keeps_all_rounds_in_few_files(spark):
    """A made-up table whose keys all fail once."""
    from tidemark.sources.schemas import FEATURES, RAW_RESPONSES

    def provider():
        def call(row, timeout_s, options):
            if row["attempt"] == 1:
                raise ValueError("made-up failure")
            return [{"type": "text", "text": "made-up news"}]
        return call

    root, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    keys = spark.range(500).withColumnRenamed("id", "core_feature_id")
    spark.createDataFrame([], FEATURES).unionByName(keys, allowMissingColumns=True).write.parquet(f"{root}/features.parquet")
    spark.createDataFrame([], RAW_RESPONSES).write.parquet(f"{root}/raw_responses.parquet")
    result = resume_run(spark, root, provider, datetime(2026, 1, 3, 3), work=work)
    assert result.where("calls = 2 AND outcome = 'updated'").count() == 500
    assert len(answer_files(f"{work}/ledger")) < 50


def test_every_round_of_a_resumed_run_uses_all_calls_in_flight(spark):
    """A made-up table whose keys all fail twice, on as many tasks as there may be calls at once."""
    from tidemark.sources.schemas import FEATURES, RAW_RESPONSES

    seen = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def provider():
        from pyspark import TaskContext

        def call(row, timeout_s, options):
            open(f"{seen}/{row['attempt']}-{TaskContext.get().partitionId()}", "w").close()
            if row["attempt"] < 3:
                raise ValueError("made-up failure")
            return [{"type": "text", "text": "made-up news"}]
        return call

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys = spark.range(500).withColumnRenamed("id", "core_feature_id")
    spark.createDataFrame([], FEATURES).unionByName(keys, allowMissingColumns=True).write.parquet(f"{root}/features.parquet")
    spark.createDataFrame([], RAW_RESPONSES).write.parquet(f"{root}/raw_responses.parquet")
    assert resume_run(spark, root, provider, datetime(2026, 1, 3, 3)).where("calls = 3").count() == 500
    # Ten calls may be in flight: one per task where ten cores or more are free, else a few per task.
    threads = -(-10 // spark.sparkContext.defaultParallelism)
    assert len(os.listdir(seen)) == 3 * (10 // threads)
