"""Declared schemas of the tables the library reads and writes.

Reads always use these schemas, never inference, so a file with a drifted type fails
loudly instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "core_feature_id"

# The seven columns of the keyed feature table, in table order.
FEATURE_COLUMNS = [
    "core_feature_id",
    "car_manufacturer",
    "car_name",
    "car_model",
    "core_feature",
    "core_feature_news",
    "news_updated",
]
# The six non-key columns compared when two versions of a row are diffed.
VALUE_COLUMNS = FEATURE_COLUMNS[1:]

FEATURES = T.StructType([
    T.StructField("core_feature_id", T.LongType()),
    T.StructField("car_manufacturer", T.StringType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("car_model", T.StringType()),
    T.StructField("core_feature", T.StringType()),
    T.StructField("core_feature_news", T.StringType()),
    T.StructField("news_updated", T.TimestampType()),
])

# Change types of the feed, in the order a key's changes are listed within a version.
CHANGE_TYPES = ["insert", "update_preimage", "update_postimage", "delete"]
NEW_IMAGE_TYPES = ["insert", "update_postimage"]

CHANGE_FEED = T.StructType(FEATURES.fields + [
    T.StructField("_change_type", T.StringType()),
    T.StructField("_commit_version", T.LongType()),
    T.StructField("_commit_timestamp", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])
CHANGE_COLUMNS = [f.name for f in CHANGE_FEED.fields]
# A change is identified by every column except its arrival time.
CHANGE_IDENTITY = [c for c in CHANGE_COLUMNS if c != "arrived_at"]

HISTORY = T.StructType(FEATURES.fields + [
    T.StructField("effective_start_date", T.TimestampType()),
    T.StructField("effective_end_date", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("surrogate_key", T.LongType()),
    T.StructField("_commit_version", T.LongType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

CONTENT_BLOCK = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("text", T.StringType()),
])

RAW_RESPONSES = T.StructType([
    T.StructField("core_feature_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("content", T.ArrayType(CONTENT_BLOCK)),
    T.StructField("error", T.StringType()),
    T.StructField("responded_at", T.TimestampType()),
])
RESPONSE_COLUMNS = [f.name for f in RAW_RESPONSES.fields]

FEATURE_CATALOG = T.StructType([
    T.StructField("group_pos", T.IntegerType()),
    T.StructField("car_manufacturer", T.StringType()),
    T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("features", T.ArrayType(T.StringType())),
])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("first_version", T.LongType()),
    T.StructField("last_version", T.LongType()),
    T.StructField("triggered_by", T.StringType()),
])

TABLES = {
    "features": FEATURES,
    "change_feed": CHANGE_FEED,
    "feature_history": HISTORY,
    "raw_responses": RAW_RESPONSES,
    "feature_catalog": FEATURE_CATALOG,
    "refresh_runs": REFRESH_RUNS,
}
