"""Typed table reads and single-write sinks over Parquet.

Tables live either as ``<root>/<name>.parquet`` (a file or a folder of files) or in the
session catalog. Stock Spark on Parquet has no in-place UPDATE or MERGE, so every
change produces a new table version in a new folder; the previous one stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_location, use_utc, write_once
from tidemark.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the library's tables under ``root`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a declared schema, keeping the declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` into ``schema``'s columns and order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_ingest(df: DataFrame, required: list[str],
                 schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring rows into a declared schema and split off rows missing a required field.

    Returns (accepted, rejected); rejected rows carry ``reason`` = the first NULL
    required column in column order. Text is not trimmed and an empty string is a value.
    """
    if schema is not None:
        df = conform(df, schema)
    first_null = F.lit(None).cast("string")
    for c in reversed(required):
        first_null = F.when(F.col(c).isNull(), F.lit(c)).otherwise(first_null)
    tagged = df.withColumn("_reason", first_null)
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 replace: bool = False, location: str | None = None) -> None:
    """Create the namespace and an empty typed Parquet table in the session catalog.

    With ``replace`` the table is dropped and recreated (the seed job); otherwise it is
    created only when absent (the history job).
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    # With a location of its own, dropping the table deletes no files that readers still use.
    location = location or new_location(spark, name.replace(".", "-"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def append_rows(df: DataFrame, table: str) -> None:
    """Append to a catalog table, matching columns by name, in one write."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.mode("append").insertInto(table)


def switch_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows in one step.

    The rows are written to a new folder, and the catalog entry is then pointed to it: whoever
    reads the table by name sees all old or all new rows, and running reads keep the old ones.
    """
    spark = df.sparkSession
    path = new_location(spark, table.replace(".", "-"))
    write_once(conform(df, spark.table(table).schema), path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")


def scan_table(spark: SparkSession, source: str, order_by: list[str] | None = None) -> DataFrame:
    """Read a whole table (catalog name or Parquet path), optionally in key order."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.orderBy(*order_by) if order_by else df


def publish_versions(changes: DataFrame, feed_path: str) -> None:
    """Write a new feed with one folder per ``_commit_version``, however many versions there are.

    ``changes`` are stored rows whose files are sorted by version. Each task writes one small file
    after another with Arrow, in under a millisecond each, where Spark's partitioned write spends
    tens of milliseconds on every folder. The folder bears another name until all is written, so
    readers see every version whole or no version at all.
    """
    spark, under_way = changes.sparkSession, f"{feed_path}-under-way"

    def write(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark import TaskContext

        files, root = fs.FileSystem.from_uri(under_way)
        task = TaskContext.get()
        draft = f"{root}/.draft-{task.taskAttemptId()}"
        version, writer, done = None, None, 0

        def finish() -> None:
            nonlocal done
            writer.close()
            files.create_dir(f"{root}/_commit_version={version}")
            target = f"{root}/_commit_version={version}/part-{task.partitionId()}-{done}.parquet"
            if not files.get_file_info(target).is_file:  # else an earlier try of this task wrote the same rows
                files.move(draft, target)
            done += 1

        for batch in batches:
            versions = batch.column("_commit_version").to_numpy()
            rows = batch.drop_columns(["_commit_version"])
            starts = np.flatnonzero(np.diff(versions, prepend=versions[:1] - 1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(versions)], strict=True):
                if writer is None or versions[start] != version:
                    if writer is not None:
                        finish()
                    version, writer = versions[start], pq.ParquetWriter(draft, rows.schema, filesystem=files, store_schema=False)
                writer.write_batch(rows.slice(start, end - start))
        if writer is not None:
            finish()
        yield pa.RecordBatch.from_pydict({"files": [done]})

    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(feed_path).getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path(under_way))
    changes.mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
    store.create(path(f"{under_way}/_SUCCESS")).close()
    if not store.rename(path(under_way), path(feed_path)):
        raise OSError(f"{under_way} could not be renamed to {feed_path}")


def replace_version(changes: DataFrame, feed_path: str, version: int) -> None:
    """Write one version's change rows to its own folder of a feed, replacing an earlier try.

    A repeated write leaves the version there once, and a version without changes is a
    folder with a schema and no rows.
    """
    changes.drop("_commit_version").write.mode("overwrite").parquet(f"{feed_path}/_commit_version={version}")


def range_for_partitioned_write(df: DataFrame, columns: list[str]) -> DataFrame:
    """Range-partition rows before a write partitioned by ``columns[0]``.

    Each small partition value lands in one task (one file per folder) while a very large
    one, such as an initial load, is split across tasks. The partition count is explicit
    (four per core) so the many small folders are written in parallel instead of being
    coalesced into a single task that creates every file in turn.
    """
    parts = max(1, 4 * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionByRange(parts, *columns)

