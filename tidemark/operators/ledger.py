"""A ledger of service calls: every answer is stored the moment it arrives.

Calls to an enrichment service are slow and paid for, so no answered call may be repeated,
whatever breaks. Each worker task adds its answers, one line each, to a file of its own in the
shared ledger folder, so there are few files however many keys are called. A repeated task first
reads what its earlier tries stored, and a new run over the same ledger leaves out all keys with
an answer. Failed calls are answers too; the keys they belong to are called again in further
rounds, which no finished key enters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.enrich import DEFAULT_OPTIONS, Provider
from tidemark.session import write_step
from tidemark.sources.schemas import KEY, RAW_RESPONSES

CALL = T.StructType([*RAW_RESPONSES.fields, T.StructField("attempt", T.LongType())])


#: On stores that show a file only once it is closed, answers are safe after so many seconds.
FILE_SECONDS = 10


def _make_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The answers in ``folder``; a line that a lost worker left unfinished is none."""
    return spark.read.schema(CALL).json(folder, mode="DROPMALFORMED").where(F.col(KEY).isNotNull())


def _caller(provider: Provider, folder: str, run_id: int, attempt: int, as_of: datetime, threads: int,
            timeout_s: float, options: dict):
    """A task body that calls for its rows, except those that an earlier try of the task has answers for."""
    stamp, job, file_seconds = as_of.isoformat(), uuid4().hex, FILE_SECONDS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from threading import Lock
        from time import monotonic
        from uuid import uuid4

        from pyarrow import fs
        from pyspark import TaskContext

        files, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        mine = f"{job}-{task.partitionId()}-"
        done = set()
        if task.attemptNumber():
            for file in files.get_file_info(fs.FileSelector(root)):
                if file.base_name.startswith(mine):
                    with files.open_input_stream(file.path) as lines:
                        # Only whole lines count: the last one may have been cut off.
                        done.update(json.loads(line)[KEY] for line in lines.read().split(b"\n")[:-1])
        out, opened, lock = None, 0.0, Lock()

        def store(answer: dict) -> None:
            nonlocal out, opened
            line = json.dumps(answer).encode() + b"\n"
            with lock:
                if out is None or monotonic() - opened > file_seconds:
                    if out is not None:
                        out.close()
                    out, opened = files.open_output_stream(f"{root}/{mine}{uuid4().hex}.json"), monotonic()
                out.write(line)
                out.flush()

        def one(row: dict) -> int:
            if row[KEY] in done:
                return 0
            answer = {KEY: row[KEY], "run_id": run_id, "responded_at": stamp, "attempt": attempt}
            try:
                blocks = call({**row, "attempt": attempt}, timeout_s, options)
                answer["content"] = [{"type": b.get("type"), "text": b.get("text")} for b in blocks]
            except Exception as error:  # a failed call is an answer and stops no other
                answer["error"] = f"{type(error).__name__}: {error}"
            store(answer)
            return 1

        def some(rows: Iterator[dict]) -> int:
            return sum(map(one, rows))

        call = None
        try:
            with ThreadPoolExecutor(max_workers=threads) as pool:
                for rows in batches:
                    call = call or provider()
                    # All threads take their rows from one iterator, which costs less than a future per row.
                    left = iter(rows.to_dict("records"))
                    yield pd.DataFrame({"calls": [sum(pool.map(some, [left] * threads))]})
        finally:
            if out is not None:
                out.close()
    return run


def ask(requests: DataFrame, provider: Provider, ledger: str, run_id: int, as_of: datetime, attempts: int = 1,
        concurrency: int = 10, threads_per_task: int | None = None, timeout_s: float = 300.0,
        options: dict | None = None) -> DataFrame:
    """All calls made for ``requests`` (one row per key) as answers with their ``attempt`` from 1.

    A key is called until a call succeeds, ``attempts`` times at most, with never more than
    ``concurrency`` calls in flight. They are spread over as many tasks as the cluster runs at once;
    with fewer cores than calls each task has several threads, or ``threads_per_task`` if given.
    ``provider()`` is made once per task and returns
    ``call(request, timeout_s, options)``, which gives text blocks or raises, and keeps to the
    time limit; a request also holds the ``attempt``. ``ledger`` is a folder that all workers
    reach; calling again with the same one continues where it stopped.
    """
    spark = requests.sparkSession
    threads = max(1, min(threads_per_task or -(-concurrency // spark.sparkContext.defaultParallelism), concurrency))
    tasks = max(1, concurrency // threads)
    rounds, due = [], requests
    for attempt in range(1, attempts + 1):
        folder = f"{ledger}/attempt-{attempt}"

        def answers(due=due, folder=folder, attempt=attempt) -> DataFrame:
            _make_folder(spark, folder)
            left = due.join(_stored(spark, folder).select(KEY), KEY, "left_anti")
            body = _caller(provider, folder, run_id, attempt, as_of, threads, timeout_s, {**DEFAULT_OPTIONS, **(options or {})})
            left.repartition(tasks, KEY).mapInPandas(body, "calls long").agg(F.sum("calls")).collect()
            return _stored(spark, folder)

        rounds.append(write_step(spark, f"{ledger}/answers-{attempt}", answers, schema=CALL))
        failed = rounds[-1].where("error is not null").select(KEY)
        if failed.isEmpty():
            break
        due = requests.join(failed, KEY, "left_semi")
    return reduce(DataFrame.unionByName, rounds)


def last_answers(calls: DataFrame) -> DataFrame:
    """Each key's last answer in the form of recorded ones, with its number of ``calls``."""
    columns = [c for c in RAW_RESPONSES.fieldNames() if c != KEY]
    return calls.groupBy(KEY).agg(
        F.max_by(F.struct(*columns), "attempt").alias("last"), F.count("*").alias("calls")).select(KEY, "last.*", "calls")
