"""History jobs: build, maintain and inspect the type 2 history of the feature table.

Each job takes the session and the folder holding the tables and returns a DataFrame.
Jobs that must persist their result write it once to a new folder under the shared
checkpoint root and return what they read back, so the returned DataFrame never
recomputes the upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeutil import utc_ts
from tidemark.operators import reports, scd2
from tidemark.operators.feed import max_version
from tidemark.session import materialize, report
from tidemark.operators.windows import dense_numbers
from tidemark.sources.schemas import KEY, VALUE_COLUMNS
from tidemark.sources.tables import read_table


_IDENTITY_SQL = ("core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, "
                 "news_updated, _change_type, _commit_version, _commit_timestamp")
_VALUES_ORDER_SQL = ("car_manufacturer NULLS FIRST, car_name NULLS FIRST, car_model NULLS FIRST, "
                     "core_feature NULLS FIRST, core_feature_news NULLS FIRST, news_updated NULLS FIRST")


def scd2_versions(spark: SparkSession, root: str) -> DataFrame:
    """Chained validity intervals per key from the feed's new images."""
    feed = read_table(spark, root, "change_feed")
    return scd2.chain_versions(scd2.pending_images(feed, None))


SCD2_VERSIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage'))
SELECT core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, news_updated,
       _commit_version, _commit_timestamp AS effective_start_date,
       lead(_commit_timestamp) OVER w AS effective_end_date,
       (lead(_commit_timestamp) OVER w) IS NULL AS is_current,
       CAST(row_number() OVER w AS INTEGER) AS seq
FROM d WINDOW w AS (PARTITION BY core_feature_id ORDER BY _commit_version, _commit_timestamp, {_VALUES_ORDER_SQL})
"""


def scd2_full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The whole history rebuilt from the complete feed, written once to a new folder."""
    feed = read_table(spark, root, "change_feed")
    return materialize(spark, scd2.full_rebuild(feed), "history-rebuild")


SCD2_FULL_REBUILD_SQL = f"""
WITH d AS (
  SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage'))
SELECT core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, news_updated,
       _commit_timestamp AS effective_start_date,
       lead(_commit_timestamp) OVER w AS effective_end_date,
       (lead(_commit_timestamp) OVER w) IS NULL AS is_current,
       CAST(row_number() OVER (ORDER BY _commit_version, core_feature_id, {_VALUES_ORDER_SQL}) AS BIGINT)
         AS surrogate_key,
       _commit_version
FROM d WINDOW w AS (PARTITION BY core_feature_id ORDER BY _commit_version, _commit_timestamp, {_VALUES_ORDER_SQL})
"""


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys for the unseen new images, continuing above the history's largest."""
    feed = read_table(spark, root, "change_feed")
    history = read_table(spark, root, "feature_history")
    marks = scd2.read_marks(history)
    images = scd2.pending_images(feed, marks.last_version)
    numbered = dense_numbers(images, ["_commit_version", KEY], "surrogate_key",
                             tiebreak=VALUE_COLUMNS, offset=marks.max_surrogate_key)
    return numbered.select(KEY, "_commit_version", "surrogate_key")


ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH m AS (SELECT coalesce(max(surrogate_key), 0) AS m, max(_commit_version) AS c FROM feature_history),
d AS (
  SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed, m
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage')
    AND (m.c IS NULL OR _commit_version > m.c))
SELECT core_feature_id, _commit_version,
       CAST((SELECT m FROM m) + row_number() OVER (ORDER BY _commit_version, core_feature_id, {_VALUES_ORDER_SQL})
            AS BIGINT) AS surrogate_key
FROM d
"""


def first_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Keys changed since the history's last applied version and when their row ends."""
    feed = read_table(spark, root, "change_feed")
    history = read_table(spark, root, "feature_history")
    last = scd2.read_marks(history).last_version
    return scd2.first_change_per_key(scd2.pending_images(feed, last))


FIRST_CHANGE_PER_KEY_SQL = """
WITH c AS (SELECT max(_commit_version) AS c FROM feature_history),
i AS (
  SELECT core_feature_id, _commit_version, _commit_timestamp FROM change_feed, c
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage')
    AND (c.c IS NULL OR _commit_version > c.c))
SELECT core_feature_id, min(_commit_version) AS first_version,
       arg_min(_commit_timestamp, struct_pack(v := _commit_version, t := _commit_timestamp)) AS close_at
FROM i GROUP BY core_feature_id
"""


def scd2_close_rows(spark: SparkSession, root: str) -> DataFrame:
    """The history with the current row of every changed key ended; nothing added."""
    feed = read_table(spark, root, "change_feed")
    history = read_table(spark, root, "feature_history")
    last = scd2.read_marks(history).last_version
    firsts = scd2.first_change_per_key(scd2.pending_images(feed, last))
    return scd2.close_rows(history, firsts)


SCD2_CLOSE_ROWS_SQL = """
WITH c AS (SELECT max(_commit_version) AS c FROM feature_history),
f AS (
  SELECT core_feature_id,
         arg_min(_commit_timestamp, struct_pack(v := _commit_version, t := _commit_timestamp)) AS close_at
  FROM change_feed, c
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage')
    AND (c.c IS NULL OR _commit_version > c.c)
  GROUP BY core_feature_id)
SELECT h.core_feature_id, h.car_manufacturer, h.car_name, h.car_model, h.core_feature, h.core_feature_news,
       h.news_updated, h.effective_start_date,
       CASE WHEN h.is_current AND f.close_at IS NOT NULL THEN f.close_at ELSE h.effective_end_date END
         AS effective_end_date,
       CASE WHEN h.is_current AND f.close_at IS NOT NULL THEN false ELSE h.is_current END AS is_current,
       h.surrogate_key, h._commit_version
FROM feature_history h LEFT JOIN f ON h.core_feature_id = f.core_feature_id
"""


# One incremental step: close the current rows of keys with unseen images, then append
# the unseen images chained by version and numbered above the largest surrogate key.
SCD2_APPLY_SQL = f"""
WITH m AS (SELECT coalesce(max(surrogate_key), 0) AS m, max(_commit_version) AS c FROM feature_history),
d AS (
  SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed, m
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage')
    AND (m.c IS NULL OR _commit_version > m.c)),
f AS (
  SELECT core_feature_id,
         arg_min(_commit_timestamp, struct_pack(v := _commit_version, t := _commit_timestamp)) AS close_at
  FROM d GROUP BY core_feature_id),
kept AS (
  SELECT h.core_feature_id, h.car_manufacturer, h.car_name, h.car_model, h.core_feature, h.core_feature_news,
         h.news_updated, h.effective_start_date,
         CASE WHEN h.is_current AND f.close_at IS NOT NULL THEN f.close_at ELSE h.effective_end_date END
           AS effective_end_date,
         CASE WHEN h.is_current AND f.close_at IS NOT NULL THEN false ELSE h.is_current END AS is_current,
         h.surrogate_key, h._commit_version
  FROM feature_history h LEFT JOIN f ON h.core_feature_id = f.core_feature_id),
added AS (
  SELECT core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, news_updated,
         _commit_timestamp AS effective_start_date,
         lead(_commit_timestamp) OVER w AS effective_end_date,
         (lead(_commit_timestamp) OVER w) IS NULL AS is_current,
         CAST((SELECT m FROM m) + row_number() OVER (ORDER BY _commit_version, core_feature_id, {_VALUES_ORDER_SQL})
              AS BIGINT) AS surrogate_key,
         _commit_version
  FROM d WINDOW w AS (PARTITION BY core_feature_id ORDER BY _commit_version, _commit_timestamp, {_VALUES_ORDER_SQL}))
SELECT * FROM kept UNION ALL SELECT * FROM added
"""


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """One incremental step over the stored history, written once with its resume cursor."""
    feed = read_table(spark, root, "change_feed")
    history = read_table(spark, root, "feature_history")
    return materialize(spark, scd2.apply_changes(history, feed), "history-apply")



def scd2_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Seed an empty history from the current table; rejected keys go to a side output."""
    features = read_table(spark, root, "features")
    feed = read_table(spark, root, "change_feed")
    return _load(spark, features, feed, "history-initial")


def _load(spark: SparkSession, features: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    load = scd2.initial_load(features, max_version(feed))
    materialize(spark, load.rejected, f"{name}-rejected")
    return materialize(spark, load.history, name)


SCD2_INITIAL_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM features),
k AS (SELECT core_feature_id FROM d WHERE core_feature_id IS NOT NULL GROUP BY core_feature_id
      HAVING count(*) = 1)
SELECT d.core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, news_updated,
       news_updated AS effective_start_date, CAST(NULL AS TIMESTAMPTZ) AS effective_end_date, true AS is_current,
       CAST(row_number() OVER (ORDER BY d.core_feature_id) AS BIGINT) AS surrogate_key,
       (SELECT max(_commit_version) FROM change_feed) AS _commit_version
FROM d JOIN k ON d.core_feature_id = k.core_feature_id
"""


def maintain_history(spark: SparkSession, root: str) -> DataFrame:
    """Bring the history up to date: initial load when it is empty, else one incremental
    step. A failed feed read raises; with no new versions the history is unchanged."""
    feed = read_table(spark, root, "change_feed")
    history = read_table(spark, root, "feature_history")
    if history.isEmpty():
        stored = _load(spark, read_table(spark, root, "features"), feed, "history-maintain")
    else:
        stored = materialize(spark, scd2.apply_changes(history, feed), "history-maintain")
    report(spark, reports.history_summary(stored), "history-maintain-report")
    return stored


MAINTAIN_HISTORY_SQL = SCD2_APPLY_SQL


def history_as_of_time(spark: SparkSession, root: str, at: str = "2025-06-01 00:00:00") -> DataFrame:
    """Every distinct history row valid at a moment."""
    history = read_table(spark, root, "feature_history")
    return scd2.valid_at(history, utc_ts(at))


HISTORY_AS_OF_TIME_SQL = """
SELECT DISTINCT * FROM feature_history
WHERE core_feature_id IS NOT NULL AND effective_start_date <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND (effective_end_date IS NULL OR TIMESTAMPTZ '2025-06-01 00:00:00+00' < effective_end_date)
"""


def history_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Largest surrogate key, latest start and last applied version of the history."""
    return scd2.high_water_marks(read_table(spark, root, "feature_history"))


HISTORY_HIGH_WATER_MARKS_SQL = """
SELECT coalesce(max(surrogate_key), 0) AS max_surrogate_key, max(effective_start_date) AS last_start,
       coalesce(max(_commit_version), -1) AS last_version
FROM feature_history
"""


def current_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current row of each key, in key order (NULL keys last)."""
    return reports.current_rows(read_table(spark, root, "feature_history"))


CURRENT_HISTORY_ROWS_SQL = """
SELECT core_feature_id, car_manufacturer, car_name, core_feature, core_feature_news, effective_start_date,
       effective_end_date, is_current, surrogate_key
FROM feature_history WHERE is_current
"""


def key_history(spark: SparkSession, root: str, key: int = 1) -> DataFrame:
    """All versions of one key, newest first."""
    return reports.key_history(read_table(spark, root, "feature_history"), key)


KEY_HISTORY_SQL = """
SELECT core_feature_id, car_manufacturer, car_name, core_feature, core_feature_news, effective_start_date,
       effective_end_date, is_current, surrogate_key
FROM feature_history WHERE core_feature_id = 1
"""


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, distinct keys, current rows and closed rows of the history."""
    return reports.history_summary(read_table(spark, root, "feature_history"))


HISTORY_SUMMARY_SQL = """
SELECT count(*) AS total_records, count(DISTINCT core_feature_id) AS unique_features,
       CAST(sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS BIGINT) AS current_records,
       CAST(sum(CASE WHEN NOT is_current THEN 1 ELSE 0 END) AS BIGINT) AS historical_records
FROM feature_history
"""


def history_run_mode(spark: SparkSession, root: str) -> DataFrame:
    """Whether the history step would run an initial load, an incremental apply, or nothing."""
    history = read_table(spark, root, "feature_history")
    feed = read_table(spark, root, "change_feed")
    h = history.agg(F.count(F.lit(1)).alias("n"), F.max("_commit_version").alias("v")).first()
    pending = feed.where(F.col("_change_type").isin("insert", "update_postimage") & F.col(KEY).isNotNull())
    if h["v"] is not None:
        pending = pending.where(F.col("_commit_version") > F.lit(h["v"]))
    p = pending.agg(F.count(F.lit(1)).alias("pending_changes"))
    mode = (F.when(F.lit(h["n"]) == 0, "initial")
             .when(F.col("pending_changes") > 0, "incremental").otherwise("noop"))
    return p.select(mode.alias("mode"), F.lit(h["n"]).cast("long").alias("history_rows"),
                    F.lit(h["v"]).cast("long").alias("last_version"), "pending_changes")


HISTORY_RUN_MODE_SQL = """
WITH h AS (SELECT count(*) AS history_rows, max(_commit_version) AS last_version FROM feature_history),
p AS (SELECT count(*) AS pending_changes FROM change_feed, h
      WHERE _change_type IN ('insert', 'update_postimage') AND core_feature_id IS NOT NULL
        AND (h.last_version IS NULL OR _commit_version > h.last_version))
SELECT CASE WHEN history_rows = 0 THEN 'initial' WHEN pending_changes > 0 THEN 'incremental' ELSE 'noop' END
         AS mode, history_rows, last_version, pending_changes
FROM h, p
"""



def validate_history(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the history's invariants, by rule and key."""
    return scd2.check_history(read_table(spark, root, "feature_history"))


VALIDATE_HISTORY_SQL = """
WITH k AS (
  SELECT core_feature_id, count(*) AS n, count(*) FILTER (WHERE is_current) AS cur,
         count(*) FILTER (WHERE is_current IS DISTINCT FROM (effective_end_date IS NULL)) AS flag,
         count(*) FILTER (WHERE effective_end_date < effective_start_date) AS ebs
  FROM feature_history GROUP BY core_feature_id),
s AS (SELECT core_feature_id, effective_start_date, max(surrogate_key) AS max_sk
      FROM feature_history GROUP BY 1, 2),
b AS (
  SELECT h.core_feature_id, count(*) AS rows FROM feature_history h
  LEFT JOIN s ON h.core_feature_id IS NOT DISTINCT FROM s.core_feature_id
             AND h.effective_end_date = s.effective_start_date
  WHERE NOT h.is_current
    AND NOT coalesce(s.effective_start_date IS NOT NULL
                     AND (h.effective_end_date > h.effective_start_date
                          OR (h.effective_end_date = h.effective_start_date AND s.max_sk > h.surrogate_key)), false)
  GROUP BY 1),
r AS (SELECT surrogate_key FROM (SELECT DISTINCT * FROM feature_history) GROUP BY 1 HAVING count(*) > 1),
u AS (SELECT core_feature_id, count(*) AS rows FROM feature_history WHERE surrogate_key IN (SELECT * FROM r)
      GROUP BY 1)
SELECT 'null_key' AS rule, core_feature_id, n AS rows FROM k WHERE core_feature_id IS NULL
UNION ALL SELECT 'no_current', core_feature_id, n FROM k WHERE cur = 0
UNION ALL SELECT 'many_current', core_feature_id, cur FROM k WHERE cur > 1
UNION ALL SELECT 'flag_mismatch', core_feature_id, flag FROM k WHERE flag > 0
UNION ALL SELECT 'end_before_start', core_feature_id, ebs FROM k WHERE ebs > 0
UNION ALL SELECT 'broken_chain', core_feature_id, rows FROM b
UNION ALL SELECT 'surrogate_reused', core_feature_id, rows FROM u
"""
