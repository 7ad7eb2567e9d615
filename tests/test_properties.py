"""Round trips and independence from the cluster layout."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime

from pyspark.sql import functions as F

from oracle import rows_of_spark
from tidemark.operators import enrich, scd2
from tidemark.sources.schemas import KEY
from tidemark.sources.tables import read_table


def multiset(df):
    return sorted(rows_of_spark(df), key=repr)


def test_history_does_not_depend_on_partition_count(spark, sf0001):
    feed = read_table(spark, sf0001, "change_feed")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = multiset(scd2.full_rebuild(feed.repartition(2)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = multiset(scd2.full_rebuild(feed.repartition(11), block_rows=50))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert few == many


def test_calls_in_flight_stay_within_the_cap(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    prompts = spark.createDataFrame([(k, f"p{k}") for k in range(1, 33)], "core_feature_id long, prompt string")

    def provider():
        def call(row, timeout_s, options):
            marker = os.path.join(folder, f"call-{row['core_feature_id']}")
            open(marker, "w").close()
            in_flight = len([n for n in os.listdir(folder) if n.startswith("call-")])
            with open(os.path.join(folder, f"seen-{row['core_feature_id']}"), "w") as fh:
                fh.write(str(in_flight))
            time.sleep(0.05)
            os.remove(marker)
            return [{"type": "text", "text": "ok"}]
        return call

    out = enrich.enrich_rows(prompts, provider, datetime(2026, 1, 1), run_id=1, concurrency=4,
                             threads_per_partition=2).collect()
    assert sorted(r.core_feature_id for r in out) == list(range(1, 33))
    seen = [int(open(os.path.join(folder, n)).read()) for n in os.listdir(folder) if n.startswith("seen-")]
    assert len(seen) == 32 and max(seen) <= 4


def test_update_counts_report(spark, sf0001):
    from tidemark.plans.answer_jobs import updated_counts

    features = read_table(spark, sf0001, "features")
    some = features.where(F.col(KEY).isNotNull()).select(KEY).distinct().limit(5)
    row = updated_counts(features, some).first()
    assert row.keys_updated == 5 and row.rows_updated >= 5
