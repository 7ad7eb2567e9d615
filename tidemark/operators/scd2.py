"""Slowly changing dimension (type 2) history built from the change feed.

A history row is one version of a key, valid on the half-open interval
``[effective_start_date, effective_end_date)``; a NULL end marks the current row.
Rows also keep the feed version they came from (``_commit_version``), which is the
resume cursor: an incremental step applies only versions above the history's largest.

Invariants kept by these operators (``validate_history`` checks them):

* each key has exactly one current row, and ``is_current`` is true exactly when the
  end is NULL;
* a row's end equals the start of the key's next row and is never before its start;
* surrogate keys are unique, dense from the previous maximum, and never change;
* applying a feed once, twice, or split at version boundaries gives the same history.

Per-key chaining and global numbering go through the skew-safe helpers in
``tidemark.operators.windows``; closing old rows joins only *current* rows (about one
per key) with one row per changed key, so closed rows never enter a join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.feed import unique_rows
from tidemark.operators.windows import BLOCK_ROWS, dense_numbers, position_and_next
from tidemark.session import cut_lineage
from tidemark.sources.schemas import (CHANGE_IDENTITY, FEATURE_COLUMNS, HISTORY, HISTORY_COLUMNS, KEY,
                                      NEW_IMAGE_TYPES, VALUE_COLUMNS)


class Marks(NamedTuple):
    max_surrogate_key: int
    last_start: object
    last_version: int | None


def high_water_marks(history: DataFrame) -> DataFrame:
    """One row: largest surrogate key (0 when empty), latest start, last applied version
    (-1 when empty)."""
    return history.agg(
        F.coalesce(F.max("surrogate_key"), F.lit(0).cast("long")).alias("max_surrogate_key"),
        F.max("effective_start_date").alias("last_start"),
        F.coalesce(F.max("_commit_version"), F.lit(-1).cast("long")).alias("last_version"),
    )


def read_marks(history: DataFrame) -> Marks:
    """Collect the one-row high-water marks; ``last_version`` is None for an empty history."""
    row = history.agg(F.max("surrogate_key"), F.max("effective_start_date"), F.max("_commit_version")).first()
    return Marks(int(row[0] or 0), row[1], row[2])


def pending_images(feed: DataFrame, after_version: int | None) -> DataFrame:
    """New images (insert, post-image) with a non-NULL key above ``after_version``, one row
    per change (copies differing only in arrival count once), without ``arrived_at``.

    Filters run before the de-duplication so they reach the Parquet scan.
    """
    rows = feed.where(F.col("_change_type").isin(*NEW_IMAGE_TYPES) & F.col(KEY).isNotNull())
    if after_version is not None:
        rows = rows.where(F.col("_commit_version") > F.lit(after_version))
    return rows.select(*CHANGE_IDENTITY).distinct()


def first_change_per_key(images: DataFrame) -> DataFrame:
    """Per changed key: its smallest pending version and that version's commit time.

    An aggregate, so a hot key is reduced map-side before the shuffle.
    """
    first = F.min(F.struct(F.col("_commit_version").alias("v"), F.col("_commit_timestamp").alias("t")))
    return images.groupBy(KEY).agg(first.alias("_f")).select(
        KEY, F.col("_f.v").alias("first_version"), F.col("_f.t").alias("close_at"))


def chain_versions(images: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Validity intervals per key from new images: start at the commit time, end at the
    start of the key's next image by version, ``seq`` the position within the key.
    Versions decide the order; images of one key within one version are ordered by
    commit time, then by their values."""
    order = ["_commit_version", "_commit_timestamp"] + VALUE_COLUMNS
    chained = position_and_next(images, KEY, order, "_commit_timestamp", "seq", "_next_start",
                                block_of="_commit_version", block_rows=block_rows)
    return chained.select(
        *FEATURE_COLUMNS, "_commit_version",
        F.col("_commit_timestamp").alias("effective_start_date"),
        F.col("_next_start").alias("effective_end_date"),
        F.col("_next_start").isNull().alias("is_current"),
        "seq")


def new_history_rows(images: DataFrame, surrogate_offset: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """History rows for pending images: chained intervals plus surrogate keys
    ``offset + rank`` by (version, key), dense and independent of partitioning."""
    chained = chain_versions(images, block_rows)
    return number_history_rows(chained, surrogate_offset)


def number_history_rows(chained: DataFrame, surrogate_offset: int) -> DataFrame:
    """Surrogate keys for chained rows (output of ``chain_versions``), in history columns."""
    numbered = dense_numbers(chained.drop("seq"), ["_commit_version", KEY], "surrogate_key",
                             tiebreak=VALUE_COLUMNS, offset=surrogate_offset)
    return numbered.select(*HISTORY_COLUMNS)


def close_rows(history: DataFrame, firsts: DataFrame) -> DataFrame:
    """End every current row of a changed key at ``close_at``; all other rows unchanged.

    Only current rows take part in the join; closed rows and rows with a NULL flag are
    passed through untouched.
    """
    current = history.where(F.col("is_current") == F.lit(True))
    others = history.where(~F.coalesce(F.col("is_current") == F.lit(True), F.lit(False)))
    joined = current.join(firsts.select(KEY, "close_at"), on=KEY, how="left")
    hit = F.col("close_at").isNotNull()
    closed = joined.select(
        *FEATURE_COLUMNS,
        "effective_start_date",
        F.when(hit, F.col("close_at")).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "surrogate_key", "_commit_version")
    return others.select(*HISTORY_COLUMNS).unionByName(closed)


def apply_changes(history: DataFrame, feed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One incremental step: close the rows replaced by unseen new images and append the
    new versions, as one DataFrame to be written once.

    Unseen means a version above the history's largest ``_commit_version``; with no
    unseen images the output equals the input. The unseen images are chained once and
    stored: the first chained row of each key (``seq`` 1) starts at the commit time of
    its earliest unseen version, which is when its current row must end, and the same
    rows are then numbered.
    """
    marks = read_marks(history)
    chained = cut_lineage(chain_versions(pending_images(feed, marks.last_version), block_rows), "chained-versions")
    firsts = chained.where(F.col("seq") == 1).select(KEY, F.col("effective_start_date").alias("close_at"))
    kept = close_rows(history.select(*HISTORY_COLUMNS), firsts)
    added = number_history_rows(chained, marks.max_surrogate_key)
    return kept.unionByName(added)


def full_rebuild(feed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The whole history from the complete feed, ignoring any existing history."""
    return new_history_rows(pending_images(feed, None), 0, block_rows)


class InitialLoad(NamedTuple):
    history: DataFrame
    rejected: DataFrame


def initial_load(features: DataFrame, version: int | None) -> InitialLoad:
    """Seed an empty history from the current table: one current row per key, valid from
    its ``news_updated``, surrogate keys 1, 2, ... in key order.

    Exact repeats count once; NULL keys and keys held by several distinct rows are
    rejected. ``version`` is the feed version the snapshot corresponds to.
    """
    good, bad = unique_rows(features.select(*FEATURE_COLUMNS))
    numbered = dense_numbers(good, [KEY], "surrogate_key")
    history = numbered.select(
        *FEATURE_COLUMNS,
        F.col("news_updated").alias("effective_start_date"),
        F.lit(None).cast("timestamp").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        "surrogate_key",
        F.lit(version).cast("long").alias("_commit_version"))
    return InitialLoad(history, bad)


def valid_at(history: DataFrame, at: Column) -> DataFrame:
    """Distinct history rows valid at ``at`` (half-open intervals), NULL keys left out."""
    ok = ((F.col("effective_start_date") <= at)
          & (F.col("effective_end_date").isNull() | (at < F.col("effective_end_date"))))
    return history.where(ok & F.col(KEY).isNotNull()).distinct()


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY)


def check_history(history: DataFrame) -> DataFrame:
    """Every violation of the history invariants as (rule, key, rows); NULL keys form one
    group. Rules: null_key, no_current, many_current, flag_mismatch, end_before_start,
    broken_chain (a row that is not current whose end is NULL or no start of a later row
    of its key, rows ordered by start then surrogate key) and surrogate_reused (a surrogate key on
    rows that are not exact repeats)."""
    k = F.col(KEY)
    cur = F.col("is_current") == F.lit(True)
    end, start = F.col("effective_end_date"), F.col("effective_start_date")
    flag_bad = ~F.coalesce(F.col("is_current") == end.isNull(), F.lit(False))
    per_key = history.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(cur, 1)).alias("_cur"),
        F.count(F.when(flag_bad, 1)).alias("_flag"),
        F.count(F.when(end < start, 1)).alias("_ebs"))

    def rule(name: str, where, rows) -> DataFrame:
        return per_key.where(where).select(F.lit(name).alias("rule"), KEY, rows.cast("long").alias("rows"))

    parts = [
        rule("null_key", k.isNull(), F.col("_all")),
        rule("no_current", F.col("_cur") == 0, F.col("_all")),
        rule("many_current", F.col("_cur") > 1, F.col("_cur")),
        rule("flag_mismatch", F.col("_flag") > 0, F.col("_flag")),
        rule("end_before_start", F.col("_ebs") > 0, F.col("_ebs")),
    ]
    starts = history.groupBy(KEY, "effective_start_date").agg(F.max("surrogate_key").alias("_max_sk"))
    starts = starts.select(F.col(KEY).alias("_k"), F.col("effective_start_date").alias("_s"), "_max_sk")
    closed = history.where(~F.col("is_current"))
    joined = closed.join(starts, closed[KEY].eqNullSafe(starts["_k"]) & (closed["effective_end_date"] == starts["_s"]),
                         "left")
    # Rows are ordered by start (NULL last) then surrogate key, so a closed row with an
    # unknown start has only NULL-start rows after it and can never be continued.
    later = F.coalesce(F.col("_s").isNotNull() & ((F.col("effective_end_date") > F.col("effective_start_date"))
                                                  | ((F.col("effective_end_date") == F.col("effective_start_date"))
                                                     & (F.col("_max_sk") > F.col("surrogate_key")))),
                       F.lit(False))
    broken = (joined.where(~later).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit("broken_chain").alias("rule"), KEY, "rows"))
    reused = (history.groupBy("surrogate_key").agg(F.count_distinct(F.struct(*HISTORY_COLUMNS)).alias("_d"))
                     .where(F.col("_d") > 1).select("surrogate_key"))
    reused_rows = (history.join(reused, "surrogate_key").groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit("surrogate_reused").alias("rule"), KEY, "rows"))
    out = parts[0]
    for p in parts[1:] + [broken, reused_rows]:
        out = out.unionByName(p)
    return out
