"""Shuffle a corpus and cut it into shards of equal row counts.

Two passes over the data, as for files that do not fit in memory. The first scatters
records by a seeded hash into buckets of a bounded size; the second shuffles each bucket
in memory (Spark's ``shuffle`` is a Fisher-Yates pass) and lays the buckets end to end, so
a shard is a contiguous range of the shuffled order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import text_blocks

BUCKET_BYTES = 16 << 20


def _bucket_starts(scattered: DataFrame) -> DataFrame:
    """The number of rows in the buckets before each one, as running sums on two levels."""
    counts = (scattered.groupBy("bucket").agg(F.count("*").alias("n"))
              .withColumn("run", F.expr("bucket div 1024")))
    inside = Window.partitionBy("run").orderBy("bucket")
    runs = counts.groupBy("run").agg(F.sum("n").alias("n_run")).withColumn(
        "before", F.sum("n_run").over(Window.orderBy("run")) - F.col("n_run"))
    return counts.withColumn("start", F.sum("n").over(inside) - F.col("n")).join(runs, "run").select(
        "bucket", (F.col("start") + F.col("before")).alias("start"))


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES, text: str = "text") -> DataFrame:
    """``docs`` in random order with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0).

    Row counts of two shards differ by one at most, whatever the data. Rows are scattered by
    a hash of all their columns, so no source, key or group of equal texts shares a bucket;
    only rows equal in every column do. NULLs are values like others, an empty table gives
    an empty result, and input columns named ``shard`` or ``slot`` are replaced. Columns
    must be of sortable types.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs = docs.select(*names)
    total, buckets = docs.count(), text_blocks(docs, bucket_bytes, text)
    place = F.xxhash64(F.lit(seed), *names)
    scattered = docs.select(F.pmod(place, F.lit(buckets)).alias("bucket"), place.alias("place"),
                            F.struct(*names).alias("record"))
    starts = _bucket_starts(scattered.select("bucket"))
    # A bucket's start travels with its records, so the records are shuffled once.
    gathered = (
        scattered.withColumn("start", F.lit(None).cast("long"))
        .unionByName(starts, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "place")
        .groupBy("bucket").agg(F.collect_list("record").alias("records"), F.max("start").alias("start"))
    )
    rank = F.col("start") + F.col("pos")
    shard = F.expr(f"((start + pos) * {shards}) div {max(total, 1)}")
    return (
        gathered.select("start", F.posexplode(F.shuffle("records", seed)).alias("pos", "record"))
        .select("record.*", shard.cast("int").alias("shard"), rank.alias("__rank"))
        .withColumn("slot", F.col("__rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .drop("__rank")
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the result of :func:`shuffle_into_shards` with one folder per shard, in slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
