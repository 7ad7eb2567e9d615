"""Change-feed operators.

The feed holds every change of the keyed table: ``insert``, ``update_preimage`` and
``update_postimage`` (same version) and ``delete``, with ``_commit_version``,
``_commit_timestamp`` and the time the row landed (``arrived_at``). Rows equal in every
column but ``arrived_at`` are one change delivered more than once.

Per-key "latest row" selections use ``max(struct(...))`` aggregates rather than a
window over the key: the aggregate combines map-side, so a key holding a third of the
feed is reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import over_earlier
from tidemark.sources.schemas import (CHANGE_COLUMNS, CHANGE_IDENTITY, CHANGE_TYPES, FEATURE_COLUMNS,
                                      KEY, NEW_IMAGE_TYPES, VALUE_COLUMNS)


def dedupe_changes(feed: DataFrame) -> DataFrame:
    """One row per change, keeping the earliest ``arrived_at`` of its copies.

    Grouping is on every identity column (NULL equals NULL), which includes the version,
    so a hot key's rows spread over many groups.
    """
    return (feed.groupBy(*CHANGE_IDENTITY).agg(F.min("arrived_at").alias("arrived_at"))
                .select(*CHANGE_COLUMNS))


def distinct_changes(feed: DataFrame) -> DataFrame:
    """The feed without ``arrived_at``, one row per change."""
    return feed.select(*CHANGE_IDENTITY).distinct()


def new_images(feed: DataFrame) -> DataFrame:
    """Rows carrying a key's new state: ``insert`` and ``update_postimage``."""
    return feed.where(F.col("_change_type").isin(*NEW_IMAGE_TYPES))


def read_changes(feed: DataFrame, starting_version: int) -> DataFrame:
    """All changes from ``starting_version`` onward, inclusive, as stored.

    The version is a literal, so the filter prunes version partitions and row groups.
    """
    return feed.where(F.col("_commit_version") >= F.lit(starting_version))


def latest_version(feed: DataFrame) -> DataFrame:
    """One row: the largest version and the largest commit time among its rows."""
    top = F.max(F.struct(F.col("_commit_version").alias("v"), F.col("_commit_timestamp").alias("t")))
    return (feed.agg(top.alias("_top"))
                .select(F.col("_top.v").alias("latest_version"), F.col("_top.t").alias("committed_at")))


def max_version(feed: DataFrame) -> int | None:
    """The feed's largest version as a Python value (one-row aggregate)."""
    return feed.agg(F.max("_commit_version")).first()[0]


def _deciding_row(rows: DataFrame) -> DataFrame:
    """Per key, the change row with the largest version; a new image beats a delete of the
    same version. Input: non-NULL keys, insert/post-image/delete rows only."""
    pick = F.max(F.struct(
        F.col("_commit_version"),
        F.when(F.col("_change_type") == "delete", 0).otherwise(1).alias("_img"),
        *[F.col(c) for c in VALUE_COLUMNS],
        F.col("_commit_timestamp"),
        F.col("_change_type"),
    ))
    return rows.groupBy(KEY).agg(pick.alias("_d")).select(
        KEY, *[F.col(f"_d.{c}").alias(c) for c in VALUE_COLUMNS + ["_change_type", "_commit_version",
                                                                  "_commit_timestamp"]])


def _state_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col(KEY).isNotNull()
                      & F.col("_change_type").isin("insert", "update_postimage", "delete"))


def snapshot_at_version(feed: DataFrame, version: int | None) -> DataFrame:
    """The table right after ``version``: per key the deciding row at or below it,
    keys whose deciding row is a delete left out. Repeated rows do not matter."""
    rows = _state_rows(feed)
    if version is not None:
        rows = rows.where(F.col("_commit_version") <= F.lit(version))
    else:
        rows = rows.where(F.lit(False))
    return _deciding_row(rows).where(F.col("_change_type") != "delete").select(*FEATURE_COLUMNS)


def snapshot_at_time(feed: DataFrame, at: Column) -> DataFrame:
    """The table as it stood at commit time ``at`` (commits at ``at`` included)."""
    rows = _state_rows(feed).where(F.col("_commit_timestamp") <= at)
    return _deciding_row(rows).where(F.col("_change_type") != "delete").select(*FEATURE_COLUMNS)


def compact_changes(feed: DataFrame) -> DataFrame:
    """The net last change per key as an upsert-or-delete batch."""
    d = _deciding_row(_state_rows(feed))
    return d.select(
        KEY,
        F.when(F.col("_change_type") == "delete", "delete").otherwise("upsert").alias("op"),
        *VALUE_COLUMNS, "_commit_version", "_commit_timestamp")


class CapturedChanges(NamedTuple):
    changes: DataFrame
    rejected: DataFrame


def unique_rows(df: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Split a snapshot into rows with a unique non-NULL key and rejected rows.

    Exact repeats count once. Rejected rows carry ``reason`` (``null_key`` or
    ``repeated_key``: the key is held by several distinct rows). Distinct rows are
    counted per key with an aggregate that also keeps the row itself, so accepted rows
    need no join and a key with many rows is reduced map-side; only rejected keys are
    joined back to recover their rows.
    """
    values = [c for c in df.columns if c != key]
    distinct = df.distinct()
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                        F.max(F.struct(*values)).alias("_row"))
    good = (per_key.where(F.col(key).isNotNull() & (F.col("_rows") == 1))
                   .select(key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*df.columns))
    bad_keys = per_key.where(F.col(key).isNull() | (F.col("_rows") > 1)).select(F.col(key).alias("_bad_key"))
    bad = (distinct.join(bad_keys, distinct[key].eqNullSafe(bad_keys["_bad_key"]), "inner").drop("_bad_key")
                   .withColumn("reason", F.when(F.col(key).isNull(), "null_key").otherwise("repeated_key")))
    return good, bad


def capture_changes(before: DataFrame, after: DataFrame, version: int, committed_at: Column,
                    key: str = KEY) -> CapturedChanges:
    """Diff two snapshots into change rows of one new version.

    ``insert`` (only after), ``delete`` (only before), and ``update_preimage`` plus
    ``update_postimage`` when any value column differs (NULL equals NULL). Identical
    rows emit nothing. NULL and repeated keys go to ``rejected`` with the side.
    """
    values = [c for c in FEATURE_COLUMNS if c != key]
    b_ok, b_bad = unique_rows(before.select(*FEATURE_COLUMNS), key)
    a_ok, a_bad = unique_rows(after.select(*FEATURE_COLUMNS), key)
    b = b_ok.select(key, F.struct(*values).alias("_b"))
    a = a_ok.select(key, F.struct(*values).alias("_a"))
    j = b.join(a, on=key, how="full_outer")
    same = F.col("_b").eqNullSafe(F.col("_a"))
    kind = (F.when(F.col("_b").isNull(), F.array(F.lit("insert")))
             .when(F.col("_a").isNull(), F.array(F.lit("delete")))
             .when(~same, F.array(F.lit("update_preimage"), F.lit("update_postimage"))))
    j = j.withColumn("_kinds", kind).where(F.col("_kinds").isNotNull())
    j = j.select(key, "_a", "_b", F.explode("_kinds").alias("_change_type"))
    image = F.when(F.col("_change_type").isin("insert", "update_postimage"), F.col("_a")).otherwise(F.col("_b"))
    changes = j.select(key, image.alias("_img"), "_change_type").select(
        key, *[F.col(f"_img.{c}").alias(c) for c in values], "_change_type",
        F.lit(version).cast("long").alias("_commit_version"),
        committed_at.alias("_commit_timestamp"))
    rejected = (b_bad.withColumn("side", F.lit("before"))
                .unionByName(a_bad.withColumn("side", F.lit("after"))))
    return CapturedChanges(changes, rejected)


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows that landed after some row of a larger version had already landed.

    A row of version v arriving at a is late when the earliest arrival over versions above v
    is before a. ``overtaken_by`` is the largest version with a row arriving strictly before
    a: late arrival times and the versions' first arrivals are put in one order, hour by
    hour, and the largest version so far is carried along.
    """
    per_version = feed.where("_commit_version is not null").groupBy("_commit_version").agg(
        F.min("arrived_at").alias("_first"))
    overtaken = over_earlier(per_version, -F.col("_commit_version"), "_first", "_later_first", largest=False)
    late = (feed.join(overtaken.select("_commit_version", "_later_first"), "_commit_version")
                .where(F.col("_later_first") < F.col("arrived_at")))
    times = (late.select("arrived_at", F.lit(None).cast("long").alias("_v")).distinct()
                 .unionByName(per_version.select(F.col("_first").alias("arrived_at"), F.col("_commit_version").alias("_v")))
                 .where("arrived_at is not null")
                 .withColumn("_us", F.unix_micros("arrived_at")).withColumn("_hour", F.expr("_us div 3600000000")))
    hours = over_earlier(times.groupBy("_hour").agg(F.max("_v").alias("_v")), F.col("_hour"), "_v", "_before_hour")
    so_far = Window.partitionBy("_hour").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    known = (times.withColumn("_in_hour", F.max("_v").over(so_far)).where("_v is null")
                  .join(hours.drop("_v"), "_hour")
                  .select("arrived_at", F.greatest("_before_hour", "_in_hour").alias("overtaken_by")))
    return late.join(known, "arrived_at", "left").select(
        KEY, "_commit_version", "_change_type", "arrived_at",
        F.floor((F.unix_micros("arrived_at") - F.unix_micros("_commit_timestamp")) / F.lit(1_000_000))
        .cast("long").alias("delay_seconds"),
        F.col("overtaken_by").cast("long").alias("overtaken_by"))


def version_gaps(feed: DataFrame) -> DataFrame:
    """Maximal runs of versions in [min, max] that no row carries."""
    versions = feed.select("_commit_version").distinct()
    gaps = over_earlier(versions, F.col("_commit_version"), "_commit_version", "_prev").where("_commit_version - _prev > 1")
    return gaps.select(
        (F.col("_prev") + 1).alias("first_missing"),
        (F.col("_commit_version") - 1).alias("last_missing"),
        (F.col("_commit_version") - F.col("_prev") - 1).alias("missing"))


def deciding_rows(feed: DataFrame) -> DataFrame:
    """Per non-NULL key, its insert, post-image or delete row of largest version (a new
    image beats a delete of the same version), with the change type and commit time."""
    return _deciding_row(_state_rows(feed))


def clean_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw feed rows into clean changes and quarantined rows with a ``reason``.

    Invalid: an unknown change type (exact, case-sensitive), a NULL version or commit
    time, or a NULL key on a pre-image, post-image or delete. Valid copies of one change
    keep the earliest arrival.
    """
    t = F.col("_change_type")
    reason = (F.when(t.isNull() | ~t.isin(*CHANGE_TYPES), "bad_change_type")
               .when(F.col("_commit_version").isNull(), "null_version")
               .when(F.col("_commit_timestamp").isNull(), "null_commit_timestamp")
               .when(F.col(KEY).isNull() & t.isin("update_preimage", "update_postimage", "delete"), "null_key"))
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    clean = dedupe_changes(tagged.where(F.col("reason").isNull()).drop("reason"))
    return clean, quarantine
