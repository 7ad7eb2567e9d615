"""Named tables: one atomic change of contents, and history steps that add nothing twice."""

from __future__ import annotations

from tidemark.plans import named_tables
from tidemark.sources.schemas import FEATURES
from tidemark.sources.tables import append_rows, create_table, read_table, switch_table


def test_a_reader_keeps_its_version(spark):
    create_table(spark, "switching.features", FEATURES, replace=True)
    row = lambda key: (key, "M", "M C", "C", "f", "n", None)
    append_rows(spark.createDataFrame([row(1), row(2)], FEATURES), "switching.features")
    reader = spark.table("switching.features")
    reader.count()
    switch_table(spark.table("switching.features").where("core_feature_id = 2"), "switching.features")
    assert {r[0] for r in reader.collect()} == {1, 2}
    assert {r[0] for r in spark.table("switching.features").collect()} == {2}
    append_rows(spark.createDataFrame([row(3)], FEATURES), "switching.features")
    assert {r[0] for r in spark.table("switching.features").collect()} == {2, 3}


def test_repeated_steps_add_nothing(spark, odd):
    named_tables.bootstrap_and_run(spark, odd, "repeating")
    count = lambda: [spark.table(f"repeating.{t}").count() for t in ("features", "change_feed", "feature_history")]
    before, place = count(), spark.table("repeating.feature_history").inputFiles()
    answers = read_table(spark, odd, "raw_responses").where("run_id = 367")
    named_tables.run_cycle(spark, "repeating", answers, 367)
    named_tables.advance_history(spark, "repeating")
    assert count() == before and spark.table("repeating.feature_history").inputFiles() == place
    reasons = {r.reason for r in spark.table("repeating.rejected_features").select("reason").distinct().collect()}
    assert "repeated_key" in reasons and "core_feature_id" in reasons
