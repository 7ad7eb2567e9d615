"""Projections, filters, sorts and aggregates used to inspect the table and its history.

All are plain DataFrame operators: filters and projections reach the Parquet scan,
aggregates combine map-side, and sorted listings use a range-partitioned sort (or a
top-k when limited), so none gathers rows on the driver.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.schemas import KEY

# Columns shown when history rows are listed for people.
HISTORY_LISTING = ["core_feature_id", "car_manufacturer", "car_name", "core_feature", "core_feature_news",
                   "effective_start_date", "effective_end_date", "is_current", "surrogate_key"]


def lookup_rows(df: DataFrame, keys: DataFrame | Iterable[int], key: str = KEY,
                columns: list[str] | None = None) -> DataFrame:
    """Rows whose key is in ``keys`` (a one-column DataFrame, joined as a semi-join, or a
    short literal list, pushed to the scan as an IN filter). NULL keys never match."""
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
        out = df.join(wanted, key, "left_semi")
    else:
        out = df.where(F.col(key).isin(*list(keys)))
    return out.select(*(columns or df.columns))


def preview_rows(df: DataFrame, order_by: list[Column], n: int = 10, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1 (a top-k, not a sort)."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(pos), *df.columns)


def current_rows(history: DataFrame, key: str = KEY) -> DataFrame:
    """Current history rows in key order (NULL keys last), then surrogate key."""
    return (history.where(F.col("is_current") == F.lit(True))
                   .orderBy(F.col(key).asc_nulls_last(), "surrogate_key").select(*HISTORY_LISTING))


def key_history(history: DataFrame, value, key: str = KEY) -> DataFrame:
    """All history rows of one key, newest first."""
    return (history.where(F.col(key) == F.lit(value))
                   .orderBy(F.col("effective_start_date").desc(), F.col("surrogate_key").desc())
                   .select(*HISTORY_LISTING))


def distinct_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys in ascending order, kept as a distributed table."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key)


def key_stats(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct keys, smallest and largest key, NULL-key rows and all rows."""
    return df.agg(
        F.count_distinct(key).alias("keys"), F.min(key).alias("min_key"), F.max(key).alias("max_key"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_rows"), F.count(F.lit(1)).alias("rows"))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def history_summary(history: DataFrame, key: str = KEY) -> DataFrame:
    """Total rows, distinct keys, current rows and closed rows (the last two NULL when the
    history is empty)."""
    return history.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(key).alias("unique_features"),
        F.sum(F.when(F.col("is_current") == F.lit(True), 1).otherwise(0)).cast("long").alias("current_records"),
        F.sum(F.when(F.col("is_current") == F.lit(False), 1).otherwise(0)).cast("long").alias("historical_records"),
    )
