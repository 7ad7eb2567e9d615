"""Ordered computations that no single task has to do alone.

``Window.partitionBy(key)`` sends every row of a key to one task, and in a change feed one
key can hold a third of all rows; a global ``Window.orderBy`` sends *all* rows to one task.
Here ordered rows are cut into blocks of consecutive order values, each block is an ordinary
window of its own, and a table with one row per block carries totals across the borders:

* ``position_and_next`` and ``previous_source_value`` look around within a key;
* ``over_earlier`` is a running minimum or maximum over a whole table;
* ``dense_numbers`` numbers a whole table 1..N.

Only block tables, never rows, are ordered without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

_ALL_BEFORE = (Window.unboundedPreceding, -1)

#: About how many rows of one key a task takes.
BLOCK_ROWS = 1_000_000


def _in_blocks(df: DataFrame, key: str, block_of: str, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with a block number ``_blk`` per key, and its rows of keys with several blocks.

    A key gets one block per ``block_rows`` rows, each an equal range of ``block_of``. The
    table of keys with several blocks has at most one row per ``block_rows`` rows of ``df``,
    so it is small enough to broadcast at any size.
    """
    sizes = df.groupBy(key).agg(F.count("*").alias("_n"), F.min(block_of).alias("_low"), F.max(block_of).alias("_high"))
    large = F.broadcast(sizes.where(F.col("_n") > block_rows).select(
        key, "_low", ((F.col("_high") - F.col("_low") + 1) / F.ceil(F.col("_n") / block_rows)).alias("_width")))
    number = F.coalesce(F.floor((F.col(block_of) - F.col("_low")) / F.col("_width")), F.lit(0))
    numbered = lambda how: df.join(large, key, how).withColumn("_blk", number).drop("_low", "_width")
    return numbered("left"), numbered("inner")


def position_and_next(df: DataFrame, key: str, order: list[str], value: str, pos_col: str, next_col: str,
                      block_of: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``pos_col`` (1-based position within ``key`` by ``order``) and ``next_col``
    (``value`` of the following row, NULL for the last).

    ``block_of`` is the integer column (the version) that ``order`` starts with. When
    ``value`` is itself one of the ``order`` columns, a block's first value is found from
    the order columns up to it only, which keeps long texts out of the block table. Rows
    with a NULL key must be removed first.
    """
    rows, split = _in_blocks(df, key, block_of, block_rows)
    lead_cols = order[:order.index(value)] if value in order else order
    first = F.min(F.struct(*[F.col(c) for c in lead_cols], F.col(value).alias("_v")))
    by_block = Window.partitionBy(key).orderBy("_blk")
    blocks = split.groupBy(key, "_blk").agg(F.count("*").alias("_n"), first.alias("_first")).select(
        key, "_blk", F.sum("_n").over(by_block.rowsBetween(*_ALL_BEFORE)).alias("_before"),
        F.lead("_first._v").over(by_block).alias("_after"))
    inside = Window.partitionBy(key, "_blk").orderBy(*order)
    rows = rows.withColumn("_pos", F.row_number().over(inside)).withColumn("_next", F.lead(value).over(inside))
    return rows.join(F.broadcast(blocks), [key, "_blk"], "left").withColumns({
        pos_col: (F.coalesce("_before", F.lit(0)) + F.col("_pos")).cast("int"),
        next_col: F.coalesce("_next", "_after"),
    }).drop("_blk", "_pos", "_next", "_before", "_after")


def previous_source_value(df: DataFrame, key: str, order: list[str], value: str, is_source: str, out: str,
                          block_of: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = ``value`` of the latest earlier row (by ``order``) of the same key
    whose ``is_source`` flag is true; NULL when there is none."""
    rows, split = _in_blocks(df, key, block_of, block_rows)
    last = F.max(F.when(F.col(is_source), F.struct(*order, F.col(value).alias("_v"))))
    blocks = split.groupBy(key, "_blk").agg(last.alias("_last")).select(key, "_blk", F.last(
        "_last._v", ignorenulls=True).over(Window.partitionBy(key).orderBy("_blk").rowsBetween(*_ALL_BEFORE)).alias("_before"))
    inside = Window.partitionBy(key, "_blk").orderBy(*order).rowsBetween(*_ALL_BEFORE)
    rows = rows.withColumn("_prev", F.last(F.when(F.col(is_source), F.col(value)), ignorenulls=True).over(inside))
    return rows.join(F.broadcast(blocks), [key, "_blk"], "left").withColumn(
        out, F.coalesce("_prev", "_before")).drop("_blk", "_prev", "_before")


def over_earlier(df: DataFrame, order: Column, value: str, out: str, largest: bool = True,
                 width: int = 4096) -> DataFrame:
    """Add ``out`` = the largest (or smallest) ``value`` of all rows with a smaller ``order``.

    ``order`` is an integer, different in every row; rows where it is NULL are left out.
    Blocks are ranges of ``width`` order values.
    """
    pick, merge = (F.max, F.greatest) if largest else (F.min, F.least)
    rows = df.withColumn("_by", order).where("_by is not null").withColumn("_blk", F.floor(F.col("_by") / width))
    blocks = rows.groupBy("_blk").agg(pick(value).alias("_v")).select(
        "_blk", pick("_v").over(Window.orderBy("_blk").rowsBetween(*_ALL_BEFORE)).alias("_before"))
    inside = Window.partitionBy("_blk").orderBy("_by").rowsBetween(*_ALL_BEFORE)
    return rows.withColumn("_in", pick(value).over(inside)).join(blocks, "_blk").withColumn(
        out, merge("_in", "_before")).drop("_by", "_blk", "_in", "_before")


def dense_numbers(df: DataFrame, order: list[str], out: str, tiebreak: list[str] | None = None,
                  offset: int = 0) -> DataFrame:
    """Number all rows ``offset + 1, offset + 2, ...`` by ``order``, then ``tiebreak``.

    The rows are range-partitioned and sorted as for a global sort and stored with their
    place in their partition; what lies in earlier partitions is added from a table with one
    row per partition. The numbers do not depend on how many partitions there are.
    """
    placed = cut_lineage(
        df.repartitionByRange(*order).sortWithinPartitions(*order, *(tiebreak or []))
        .withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    # The upper bits of such an id are the partition, the lower 33 the row's place in it.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    before = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(*_ALL_BEFORE)), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), "_part").withColumn(
        out, (F.lit(offset + 1) + F.col("_before") + place).cast("long")).drop("_at", "_part", "_before")
