"""Table DDL, typed ingest, append and scan round trips in the session catalog."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from tidemark.session import cut_lineage
from tidemark.sources.schemas import CHANGE_FEED, FEATURES
from tidemark.sources.tables import append_rows, create_table, publish_versions, read_path, scan_table, typed_ingest


def test_create_append_scan_round_trip(spark):
    rows = [(2, "M", "M C", "C", "f", "n2", datetime(2025, 1, 2)), (1, "M", "M C", "C", "g", "n1", datetime(2025, 1, 1))]
    create_table(spark, "seeding.features_rt", FEATURES, replace=True)
    append_rows(spark.createDataFrame(rows, FEATURES), "seeding.features_rt")
    got = [tuple(r) for r in scan_table(spark, "seeding.features_rt", order_by=["core_feature_id"]).collect()]
    assert got == sorted(rows)
    create_table(spark, "seeding.features_rt", FEATURES)            # kept when it exists
    assert scan_table(spark, "seeding.features_rt").count() == 2
    create_table(spark, "seeding.features_rt", FEATURES, replace=True)  # replaced
    assert scan_table(spark, "seeding.features_rt").count() == 0


def test_typed_ingest_rejects_first_null_field(spark):
    rows = [(1, "M", "M C", "C", "f", "", datetime(2025, 1, 1)),       # empty text is a value
            (2, None, "M C", None, "f", "n", datetime(2025, 1, 1)),
            (None, "M", "M C", "C", "f", "n", None)]
    ok, bad = typed_ingest(spark.createDataFrame(rows, FEATURES), FEATURES.fieldNames(), FEATURES)
    assert [r.core_feature_id for r in ok.collect()] == [1]
    assert sorted(r.reason for r in bad.collect()) == ["car_manufacturer", "core_feature_id"]


def test_versions_are_published_whole_and_all_at_once(spark):
    """A made-up feed: one version longer than a batch of rows, and many short ones."""
    rows = spark.createDataFrame([], CHANGE_FEED).unionByName(spark.range(25_000).selectExpr(
        "id core_feature_id", "greatest(id - 24000, -1) _commit_version", "timestamp_micros(id) arrived_at",
        "if(id % 2 = 0, 'é', null) core_feature_news"), allowMissingColumns=True)
    stored = cut_lineage(rows.coalesce(1).sortWithinPartitions("_commit_version"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    publish_versions(stored, path)
    folders = [name for name in os.listdir(path) if "=" in name]
    assert len(folders) == stored.select("_commit_version").distinct().count() == 1001
    assert all(len(os.listdir(f"{path}/{folder}")) == 1 for folder in folders)
    back = read_path(spark, path, CHANGE_FEED)
    assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()

    broken = stored.withColumn("_commit_version", stored["_commit_version"] + 1).selectExpr(
        "* except (core_feature_id)", "if(core_feature_id < 24900, core_feature_id, raise_error('made-up failure')) core_feature_id")
    with pytest.raises(Exception, match="made-up failure"):
        publish_versions(broken, f"{path}-2")
    assert not os.path.exists(f"{path}-2")
