"""The daily cycle on named tables of the session catalog.

Every step finds its inputs by table name, so nothing is handed from one job to the next. A
table's new contents are written aside and then take the old ones' place in one change of the
catalog: a reader sees one whole version, and readers at work keep theirs.

``<space>.features`` is the feature table, ``<space>.change_feed`` its changes, one version per
run, and ``<space>.feature_history`` the type 2 history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeutil import utc_ts
from tidemark.operators import enrich, scd2
from tidemark.operators.feed import max_version, unique_rows
from tidemark.operators.updates import apply_updates
from tidemark.plans.answer_jobs import CHOSEN_SQL
from tidemark.sources.schemas import CHANGE_FEED, FEATURE_COLUMNS, FEATURES, HISTORY, KEY, TABLES
from tidemark.sources.tables import append_rows, create_table, read_table, switch_table, typed_ingest

NEWS_ASSIGNMENTS = {"core_feature_news": "response_text", "news_updated": "responded_at"}


def set_up(spark: SparkSession, space: str, incoming: DataFrame) -> None:
    """Create the feature table and an empty feed, replacing old ones, and fill the table.

    Exact repeats count once. Rows with a NULL in any column, and then all rows of a key that
    several rows still hold, go to ``<space>.rejected_features`` with a reason.
    """
    whole, broken = typed_ingest(incoming.select(*FEATURE_COLUMNS).distinct(), FEATURE_COLUMNS)
    single, several = unique_rows(whole)
    rejected = broken.unionByName(several)
    for name, schema in (("features", FEATURES), ("change_feed", CHANGE_FEED), ("rejected_features", rejected.schema)):
        create_table(spark, f"{space}.{name}", schema, replace=True)
    append_rows(rejected, f"{space}.rejected_features")
    append_rows(single, f"{space}.features")


def run_cycle(spark: SparkSession, space: str, answers: DataFrame, run_id: int, committed: Column | None = None) -> None:
    """Apply one run's answers to the feature table and commit them to the feed as version ``run_id``.

    The version is committed before the table changes; a repeated run finds it there and only
    completes the table. ``committed`` is by default the time of the run's last answer.
    """
    features = spark.table(f"{space}.features")
    chosen = enrich.choose_answers(enrich.with_text_and_outcome(answers.where(F.col(KEY).isNotNull())), [KEY])
    updates = chosen.where("outcome = 'updated'").join(features.select(KEY), KEY, "left_semi")
    if spark.table(f"{space}.change_feed").where(F.col("_commit_version") == run_id).isEmpty():
        before = features.join(updates.select(KEY), KEY, "left_semi")
        time = committed if committed is not None else F.lit(answers.agg(F.max("responded_at")).first()[0]).cast("timestamp")
        images = before.withColumn("_change_type", F.lit("update_preimage")).unionByName(
            apply_updates(before, updates, NEWS_ASSIGNMENTS).withColumn("_change_type", F.lit("update_postimage")))
        append_rows(images.withColumns({"_commit_version": F.lit(run_id).cast("long"), "_commit_timestamp": time, "arrived_at": time}),
                    f"{space}.change_feed")
    switch_table(apply_updates(features, updates, NEWS_ASSIGNMENTS), f"{space}.features")


def advance_history(spark: SparkSession, space: str) -> DataFrame:
    """Bring the history up to the feed's last version: create and load it if it is not there,
    else apply the versions it lacks. Without any, the history stays as it is."""
    name = f"{space}.feature_history"
    create_table(spark, name, HISTORY)
    feed, history = spark.table(f"{space}.change_feed"), spark.table(name)
    if history.isEmpty():
        switch_table(scd2.initial_load(spark.table(f"{space}.features"), max_version(feed)).history, name)
    elif not scd2.pending_images(feed, scd2.read_marks(history).last_version).isEmpty():
        switch_table(scd2.apply_changes(history, feed), name)
    return spark.table(name)


def bootstrap_and_run(spark: SparkSession, root: str, space: str | None = None, runs: tuple[int, int] = (366, 367),
                      committed: str = "2026-01-05 02:00:00") -> DataFrame:
    """Set up the named tables where none exist and run the first two cycles; returns the history.

    The history starts from the table after the first run, and the second run, committed at
    ``committed``, is then added to it. ``space`` is the tables' namespace, by default a new one.
    """
    space = space or f"tidemark_{uuid.uuid4().hex[:12]}"
    set_up(spark, space, read_table(spark, root, "features"))
    answers = read_table(spark, root, "raw_responses")
    for run_id, time in zip(runs, (None, utc_ts(committed)), strict=True):
        run_cycle(spark, space, answers.where(F.col("run_id") == run_id), run_id, time)
        history = advance_history(spark, space)
    return history.drop("_commit_version")


BOOTSTRAP_AND_RUN_SQL = f"""
WITH {CHOSEN_SQL},
whole AS (SELECT DISTINCT * FROM features WHERE {' AND '.join(f'{c} IS NOT NULL' for c in TABLES['features'].fieldNames())}),
seeded AS (SELECT * FROM whole WHERE core_feature_id IN (SELECT core_feature_id FROM whole GROUP BY 1 HAVING count(*) = 1)),
a AS (SELECT * FROM c WHERE rn = 1 AND run_id = 366 AND outcome = 'updated'),
b AS (SELECT * FROM c WHERE rn = 1 AND run_id = 367 AND outcome = 'updated'),
first AS (
  SELECT s.* REPLACE (coalesce(a.response_text, core_feature_news) AS core_feature_news,
                      coalesce(a.responded_at, news_updated) AS news_updated)
  FROM seeded s LEFT JOIN a ON s.core_feature_id = a.core_feature_id)
SELECT first.*, news_updated AS effective_start_date,
       CASE WHEN b.core_feature_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-05 02:00:00+00' END AS effective_end_date,
       b.core_feature_id IS NULL AS is_current, row_number() OVER (ORDER BY first.core_feature_id) AS surrogate_key
FROM first LEFT JOIN b ON first.core_feature_id = b.core_feature_id
UNION ALL
SELECT first.* REPLACE (b.response_text AS core_feature_news, b.responded_at AS news_updated),
       TIMESTAMPTZ '2026-01-05 02:00:00+00', NULL, true,
       (SELECT count(*) FROM first) + row_number() OVER (ORDER BY first.core_feature_id)
FROM first JOIN b ON first.core_feature_id = b.core_feature_id
"""
