"""The ledger of calls: no answered call is repeated, failed ones are, within limits. All answers are made up."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest

from tidemark.operators import ledger

AT = datetime(2026, 1, 5, 2)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines_of(folder):
    return [line for name in os.listdir(folder) if name[0] not in "_." for line in open(f"{folder}/{name}")]


def requests(spark, n):
    return spark.range(n).selectExpr("id core_feature_id", "'request' prompt")


def test_a_killed_worker_repeats_no_answered_call(spark):
    calls, work, bomb = new_folder(), new_folder(), new_folder()

    def provider():
        def call(row, timeout_s, options):
            if row["core_feature_id"] == 37 and not os.path.exists(f"{bomb}/off"):
                os._exit(1)  # takes the worker along, in the middle of its rows
            open(f"{calls}/{row['core_feature_id']}-{os.urandom(4).hex()}", "w").close()
            return [{"type": "text", "text": "x\n'\"é"}]
        return call

    with pytest.raises(Exception):
        ledger.ask(requests(spark, 100), provider, work, 1, AT)
    stored = {str(json.loads(line)["core_feature_id"]) for line in lines_of(f"{work}/attempt-1")}
    assert 0 < len(stored) < 100
    open(f"{bomb}/off", "w").close()
    answers = ledger.last_answers(ledger.ask(requests(spark, 100), provider, work, 1, AT)).collect()
    times = Counter(name.split("-")[0] for name in os.listdir(calls))
    assert len(answers) == len(times) == 100
    assert all(times[key] == 1 for key in stored)
    assert {(r.content[0].text, r.error, r.responded_at, r.calls) for r in answers} == {("x\n'\"é", None, AT, 1)}


def test_only_failed_keys_are_called_again(spark):
    calls = new_folder()

    def provider():
        def call(row, timeout_s, options):
            open(f"{calls}/{row['core_feature_id']}-{row['attempt']}", "w").close()
            if row["attempt"] <= row["core_feature_id"]:
                raise ValueError(row["attempt"])
            return []
        return call

    work = new_folder()
    for _ in range(2):
        got = {r.core_feature_id: (r.calls, r.error) for r in ledger.last_answers(
            ledger.ask(requests(spark, 5), provider, work, 1, AT, attempts=3)).collect()}
        assert got == {0: (1, None), 1: (2, None), 2: (3, None), 3: (3, "ValueError: 3"), 4: (3, "ValueError: 3")}
        assert len(os.listdir(calls)) == 1 + 2 + 3 + 3 + 3


def test_answers_share_few_files(spark):
    work = new_folder()
    answers = ledger.ask(requests(spark, 3000), lambda: lambda row, timeout_s, options: [], work, 1, AT)
    assert answers.count() == len(lines_of(f"{work}/attempt-1")) == 3000
    assert len([name for name in os.listdir(f"{work}/attempt-1") if name.endswith(".json")]) < 50


def test_calls_are_spread_over_tasks_and_made_once(spark):
    def provider():
        from pyspark import TaskContext

        def call(row, timeout_s, options):
            return [{"type": "text", "text": str(TaskContext.get().partitionId())}]
        return call

    one_each = ledger.ask(requests(spark, 500), provider, new_folder(), 1, AT, concurrency=2).collect()
    assert len(one_each) == 500 and {r.content[0].text for r in one_each} == {"0", "1"}

    def quick():
        return lambda row, timeout_s, options: []
    threads = ledger.ask(requests(spark, 5000), quick, new_folder(), 1, AT, concurrency=8, threads_per_task=4)
    assert sorted(r.core_feature_id for r in threads.collect()) == list(range(5000))


def test_an_unfinished_line_is_no_answer(spark):
    """A made-up ledger whose last line was cut off when its worker was lost."""
    work = new_folder()
    os.mkdir(f"{work}/attempt-1")
    with open(f"{work}/attempt-1/lost.json", "w") as out:
        out.write('{"core_feature_id": 1, "run_id": 1, "responded_at": "2026-01-05T02:00:00", "attempt": 1, "error": "old"}\n'
                  '{"core_feature_id": 2, "run_id": 1, "respon')
    answers = ledger.ask(requests(spark, 4), lambda: lambda row, timeout_s, options: [], work, 1, AT)
    assert {r.core_feature_id: r.error for r in answers.collect()} == {0: None, 1: "old", 2: None, 3: None}
