"""Session helpers: UTC time, the shared work folder and lineage cuts.

Jobs that write durable results put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), each run in a new
sub-folder, so that a lost executor never loses a result that another stage reads.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all timestamps in the tables are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers 2 MB at a time, unless the session has a size of its own.

    Spark's default of 64 MB is held several times over by each task, in the JVM and in Python.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, str(2 << 20))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for the cluster.

    Raises when it is unset on a cluster: a machine-local folder would not survive the
    loss of that machine. Only a local-mode session gets a scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        # A local session runs on one machine, so a scratch folder there is shared by
        # all its tasks; it is set as the session's checkpoint folder for later jobs.
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tidemark writes durable intermediate and "
            "final results there and needs a folder shared by all executors"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed: its ``_SUCCESS`` marker is there."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame in a single job.

    A Parquet write commits through the output committer: readers see the folder only
    once its ``_SUCCESS`` marker exists, so a failed job never leaves a half result. The
    executors delete the write's shuffle files when it ends, as nothing reads them again.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, None)
    conf.set(cleanup, "true")
    try:
        writer.parquet(path)
    finally:
        conf.set(cleanup, before) if before is not None else conf.unset(cleanup)


def write_step(spark: SparkSession, path: str, build: Callable[[], DataFrame], schema=None,
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``build()`` to ``path`` unless a completed write is already there; return it read back."""
    if not is_complete(spark, path):
        df = build()
        if partition_by:
            df = df.repartitionByRange(max(1, 4 * spark.sparkContext.defaultParallelism), *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    back = spark.read.parquet(path)
    if schema is not None:
        back = back.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return back


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it read back.

    This cuts the lineage (a later action never re-runs the upstream plan, which matters
    when that plan has side effects such as service calls) and keeps the column order.
    """
    path = new_location(spark, name)
    write_once(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store ``df`` once in a new folder under the shared checkpoint root and read it back.

    Used when one intermediate result feeds several branches of a plan: the branches read
    the stored files instead of recomputing (and rescanning) the input, and a lost
    executor does not force a recomputation from the source. A Parquet write computes
    the data once, where an RDD checkpoint of an uncached DataFrame computes it twice.
    """
    return materialize(df.sparkSession, df, name)


class Stages:
    """Stored intermediate results of one computation, deleted as soon as they have served.

    ``store`` works like :func:`cut_lineage`; ``drop`` deletes what it wrote, and leaving the
    ``with`` block deletes the rest. Results that outlive the block must be stored elsewhere.
    """

    def __init__(self) -> None:
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = new_location(df.sparkSession, name)
        write_once(df, path)
        stored = df.sparkSession.read.schema(df.schema).parquet(path)
        self._paths[stored] = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        for df in stored:
            folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(self._paths.pop(df))
            folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> Stages:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*list(self._paths))


def report(spark: SparkSession, summary: DataFrame, name: str) -> dict:
    """Store a one-row job summary next to the job's output and log it; returns its values."""
    stored = materialize(spark, summary, name)
    row = stored.first()
    values = row.asDict() if row is not None else {}
    logging.getLogger("tidemark").info("%s: %s", name, values)
    return values
