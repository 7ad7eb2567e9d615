"""Checks across the three stores of a keyed table, and repair of a history from its own rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.digest import row_digest
from tidemark.functions.timeutil import utc_date
from tidemark.operators.windows import dense_numbers, position_and_next
from tidemark.session import cut_lineage
from tidemark.sources.schemas import FEATURE_COLUMNS, HISTORY_COLUMNS, KEY, NEW_IMAGE_TYPES, VALUE_COLUMNS
from tidemark.sources.tables import typed_ingest


def _last_images(feed: DataFrame, decides: Column) -> DataFrame:
    """(key, digest) of the new images in each key's largest version among the rows that ``decides`` picks.

    The join is on key and version, so the rows of a key that changes all the time are spread.
    """
    rows = feed.where(F.col(KEY).isNotNull() & decides)
    last = rows.groupBy(KEY).agg(F.max("_commit_version").alias("_commit_version"))
    images = rows.where(F.col("_change_type").isin(*NEW_IMAGE_TYPES)).join(last, [KEY, "_commit_version"], "left_semi")
    return images.select(KEY, row_digest(images, FEATURE_COLUMNS).alias("digest"))


def reconcile(features: DataFrame, feed: DataFrame, history: DataFrame) -> DataFrame:
    """(check, key, problem) for every key whose stored rows are not those that the feed tells of.

    ``table`` compares the feature table with each key's last change, ``history`` the current
    history rows with each key's last new image up to the version that the history has reached.
    A problem is ``missing`` (only the feed has rows), ``extra`` (only the store has) or
    ``different``. Rows meet as digests, each distinct one once, so no text is shuffled and a
    key with many rows is not gathered. Repeated rows and rows without a key do not count.
    """
    image = F.col("_change_type").isin(*NEW_IMAGE_TYPES)
    reached = history.agg(F.max("_commit_version")).first()[0]
    stored = lambda rows: rows.where(F.col(KEY).isNotNull()).select(KEY, row_digest(rows, FEATURE_COLUMNS).alias("digest"))
    sides = [("table", True, stored(features)), ("table", False, _last_images(feed, image | (F.col("_change_type") == "delete"))),
             ("history", True, stored(history.where("is_current"))),
             ("history", False, _last_images(feed, image & (F.col("_commit_version") <= F.lit(reached).cast("long"))))]
    rows = None
    for check, in_store, side in sides:
        side = side.select(F.lit(check).alias("check"), KEY, "digest", F.lit(in_store).alias("stored"), F.lit(not in_store).alias("told"))
        rows = side if rows is None else rows.unionByName(side)
    each = rows.groupBy("check", KEY, "digest").agg(F.max("stored").alias("stored"), F.max("told").alias("told"))
    keys = each.groupBy("check", KEY).agg(
        F.max("stored").alias("stored"), F.max("told").alias("told"), F.min(F.col("stored") & F.col("told")).alias("same"))
    return keys.where("not same").select("check", KEY, F.when(~F.col("stored"), "missing").when(
        ~F.col("told"), "extra").otherwise("different").alias("problem"))


class Repair(NamedTuple):
    history: DataFrame
    quarantined: DataFrame


def repair_history(history: DataFrame) -> Repair:
    """Chain a broken history anew from its own rows and give every row a surrogate key of its own.

    Exact repeats count once. Rows without a key or a start cannot be placed and are quarantined
    with that column's name as ``reason``. A key's rows follow each other by start, version and
    old surrogate key; each ends where the next one starts and the last one is current. Of the
    rows that share a surrogate key the first by version, key and start keeps it; the others,
    and rows without one, are numbered above the largest. ``changed`` tells which rows got
    another end, flag or surrogate key. Ties are broken by the
    other columns, so a repeated run gives the same history.
    """
    placed, quarantined = typed_ingest(history.select(*HISTORY_COLUMNS).distinct(), [KEY, "effective_start_date"])
    chained = position_and_next(placed.withColumn("_start", F.unix_micros("effective_start_date")), KEY,
                                ["_start", "_commit_version", "surrogate_key", *VALUE_COLUMNS, "effective_end_date", "is_current"],
                                "effective_start_date", "_place", "_end", "_start")
    same = F.col("_end").eqNullSafe(F.col("effective_end_date")) & F.col("is_current").eqNullSafe(F.col("_end").isNull())
    # Stored rows have lasting numbers, by which the rows of one surrogate key are joined evenly.
    chained = cut_lineage(chained.withColumn("changed", ~same).withColumns({
        "effective_end_date": F.col("_end"), "is_current": F.col("_end").isNull(), "_row": F.monotonically_increasing_id()}).select(
        *HISTORY_COLUMNS, "_place", "_row", "changed"), "chained-rows")
    holders = chained.where("surrogate_key is not null").groupBy("surrogate_key").agg(
        F.min(F.struct("_commit_version", KEY, "effective_start_date", "_place", "_row")).alias("first")).select("first._row")
    largest = history.agg(F.max("surrogate_key")).first()[0] or 0
    others = dense_numbers(chained.join(holders, "_row", "left_anti"), ["_commit_version", KEY, "effective_start_date"],
                           "surrogate_key", ["_place"], largest).withColumn("changed", F.lit(True))
    kept = chained.join(holders, "_row", "left_semi")
    return Repair(kept.unionByName(others).select(*HISTORY_COLUMNS, "changed"), quarantined)


def freshness_by_day(feed: DataFrame, old_after_days: int = 30) -> DataFrame:
    """Per UTC day of the feed: ``tracked`` keys at its end, and those whose news is ``stale`` by then.

    A key's state changes on few days; each state adds one on the day it starts and takes one
    away on the day the next one starts, and likewise from the day its news is too old. Running
    sums over these steps give every day's counts, so no key is repeated for each day.
    """
    image = F.col("_change_type").isin(*NEW_IMAGE_TYPES)
    changes = feed.where(F.col(KEY).isNotNull() & (image | (F.col("_change_type") == "delete")))
    # A new image beats a delete of its version, and the latest news among its images counts.
    state = F.max(F.struct("_commit_version", image.alias("there"), F.when(image, F.col("news_updated")).alias("news")))
    daily = changes.groupBy(KEY, utc_date("_commit_timestamp").alias("day")).agg(state.alias("state"))
    by_day = Window.partitionBy(KEY).orderBy("day")  # at most one row per key and day
    spans = daily.select("day", F.max("state").over(by_day).alias("state"), F.lead("day").over(by_day).alias("until")).where("state.there")
    # News of day d is more than n days old from the end of day d + n on; without news a key is stale at once.
    old = F.greatest("day", F.date_add(utc_date("state.news"), old_after_days))
    step = lambda day, tracked, stale: F.struct(day.alias("day"), F.lit(tracked).alias("tracked"), stale.alias("stale"))
    ages = F.col("until").isNull() | (old < F.col("until"))
    steps = spans.select(F.explode(F.array(
        step(F.col("day"), 1, F.lit(0)), step(old, 0, ages.cast("int")),
        step(F.col("until"), -1, -ages.cast("int")))).alias("s")).select("s.*").groupBy("day").agg(
        F.sum("tracked").alias("tracked"), F.sum("stale").alias("stale"))
    ends = feed.agg(F.min(utc_date("_commit_timestamp")).alias("low"), F.max(utc_date("_commit_timestamp")).alias("high"))
    days = ends.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).cast("long").alias(c)
    return days.join(steps, "day", "left").select("day", total("tracked"), total("stale"))
