"""History operators on small hand-built feeds: the worked example, split and repeated
feeds, empty inputs, invariants, and a property test over random feeds."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import scd2
from tidemark.sources.schemas import CHANGE_FEED, FEATURES, HISTORY_COLUMNS

T1, T2, T3 = datetime(2025, 1, 1, 2), datetime(2025, 1, 2, 2), datetime(2025, 1, 3, 2)


def feed_rows(rows):
    """(key, news, change type, version, commit time) -> full feed rows."""
    out = []
    for key, news, kind, version, at in rows:
        out.append((key, "Maker", "Maker Car", "Car", "feature", news, datetime(2024, 12, 1), kind, version, at, at))
    return out


EXAMPLE = feed_rows([
    (1, "a", "insert", 1, T1),
    (2, "x", "insert", 1, T1),
    (1, "a", "update_preimage", 2, T2),
    (1, "b", "update_postimage", 2, T2),
    (1, "c", "update_postimage", 3, T2),
    (3, "n", "insert", 4, T3),
    (2, "x", "delete", 4, T3),
])

# (surrogate_key, key, news, start, end, is_current)
EXPECTED = {
    (1, 1, "a", T1, T2, False),
    (2, 2, "x", T1, None, True),
    (3, 1, "b", T2, T2, False),
    (4, 1, "c", T2, None, True),
    (5, 3, "n", T3, None, True),
}


def summary(history):
    return {(r.surrogate_key, r.core_feature_id, r.core_feature_news, r.effective_start_date, r.effective_end_date,
             r.is_current) for r in history.collect()}


def rows_of(history):
    return sorted((tuple(r) for r in history.select(*HISTORY_COLUMNS).collect()), key=repr)


def test_worked_example_full_rebuild(spark):
    feed = spark.createDataFrame(EXAMPLE, CHANGE_FEED)
    assert summary(scd2.full_rebuild(feed)) == EXPECTED


@pytest.mark.parametrize("split", [1, 2, 3])
def test_split_feed_gives_the_same_history(spark, split):
    feed = spark.createDataFrame(EXAMPLE, CHANGE_FEED)
    empty = scd2.empty_history(spark)
    first = scd2.apply_changes(empty, feed.where(f"_commit_version <= {split}"))
    both = scd2.apply_changes(spark.createDataFrame(first.collect(), first.schema), feed)
    assert summary(both) == EXPECTED


def test_applying_twice_changes_nothing(spark):
    feed = spark.createDataFrame(EXAMPLE, CHANGE_FEED)
    once = scd2.apply_changes(scd2.empty_history(spark), feed)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = scd2.apply_changes(once, feed)
    assert rows_of(twice) == rows_of(once)


def test_redelivered_rows_count_once(spark):
    copies = EXAMPLE + [r[:-1] + (datetime(2025, 2, 1),) for r in EXAMPLE]
    feed = spark.createDataFrame(copies, CHANGE_FEED)
    assert summary(scd2.full_rebuild(feed)) == EXPECTED


def test_empty_feed_and_empty_history(spark):
    feed = spark.createDataFrame([], CHANGE_FEED)
    assert scd2.full_rebuild(feed).count() == 0
    history = scd2.apply_changes(scd2.empty_history(spark), spark.createDataFrame(EXAMPLE, CHANGE_FEED))
    history = spark.createDataFrame(history.collect(), history.schema)
    assert rows_of(scd2.apply_changes(history, feed)) == rows_of(history)


def test_initial_load_rejects_null_and_repeated_keys(spark):
    rows = [
        (1, "M", "M C", "C", "f", "n1", T1),
        (1, "M", "M C", "C", "f", "n1", T1),   # exact repeat: counts once
        (2, "M", "M C", "C", "f", "n2", T1),
        (2, "M", "M C", "C", "f", "other", T1),  # key held by two distinct rows
        (None, "M", "M C", "C", "f", "n", T1),
        (5, "M", "M C", "C", None, None, None),
    ]
    load = scd2.initial_load(spark.createDataFrame(rows, FEATURES), 7)
    got = sorted((r.core_feature_id, r.surrogate_key, r.is_current, r._commit_version)
                 for r in load.history.collect())
    assert got == [(1, 1, True, 7), (5, 2, True, 7)]
    assert sorted(r.reason for r in load.rejected.collect()) == ["null_key", "repeated_key", "repeated_key"]


def test_rebuilt_history_keeps_invariants(spark, sf0001):
    from tidemark.sources.tables import read_table

    history = scd2.full_rebuild(read_table(spark, sf0001, "change_feed"))
    assert scd2.check_history(history).count() == 0


def test_close_rows_leaves_closed_and_unmatched_rows(spark):
    feed = spark.createDataFrame(EXAMPLE, CHANGE_FEED)
    history = scd2.apply_changes(scd2.empty_history(spark), feed.where("_commit_version <= 1"))
    history = spark.createDataFrame(history.collect(), history.schema)
    firsts = scd2.first_change_per_key(scd2.pending_images(feed, 1))
    closed = {r.core_feature_id: (r.effective_end_date, r.is_current) for r in scd2.close_rows(history, firsts).collect()}
    assert closed == {1: (T2, False), 2: (None, True)}


change = st.tuples(st.integers(1, 3), st.sampled_from(["p", "q", "r"]),
                   st.sampled_from(["insert", "update_postimage", "delete"]), st.integers(1, 6))


@settings(max_examples=5, deadline=None)
@given(st.lists(change, min_size=1, max_size=12), st.integers(1, 6))
def test_property_split_equals_whole(spark, changes, split):
    rows = feed_rows([(k, n, t, v, datetime(2025, 1, v)) for k, n, t, v in changes])
    feed = spark.createDataFrame(rows, CHANGE_FEED)
    whole = scd2.full_rebuild(feed)
    first = scd2.apply_changes(scd2.empty_history(spark), feed.where(f"_commit_version <= {split}"))
    first = spark.createDataFrame(first.collect(), first.schema)
    stepped = scd2.apply_changes(first, feed)
    assert rows_of(stepped) == rows_of(whole)
    assert scd2.check_history(whole).count() == 0


def test_run_by_run_replay_writes_each_run_and_equals_the_rebuild(spark):
    import os
    import tempfile

    from tidemark.plans.refresh import replay_history, replay_run_by_run

    feed = spark.createDataFrame(EXAMPLE, CHANGE_FEED)
    runs = spark.createDataFrame(
        [(1, 1, T1, T1, T1, "SUCCEEDED", 1, 1, "schedule"), (2, 1, T2, T2, T2, "SUCCEEDED", 2, 3, "schedule"),
         (3, 1, T3, T3, None, "RUNNING", 4, 4, "schedule")],
        "run_id long, attempt int, scheduled_at timestamp, started_at timestamp, finished_at timestamp, "
        "state string, first_version long, last_version long, triggered_by string")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stepped = replay_run_by_run(spark, feed, runs, work)
    assert summary(stepped) == EXPECTED
    assert sorted(d for d in os.listdir(work) if d.startswith("after_run=")) == [
        "after_run=1", "after_run=2", "after_run=3", f"after_run={2**62}"]
    assert summary(replay_history(feed, runs)) == EXPECTED
    again = replay_run_by_run(spark, feed, runs, work)
    assert rows_of(again) == rows_of(stepped)


def test_replay_takes_runs_that_span_billions_of_versions(spark):
    from tidemark.plans.refresh import replay_history

    runs = spark.createDataFrame([(1, 1, 2), (2, 3, 9_000_000_000)], "run_id long, first_version long, last_version long")
    replayed = replay_history(spark.createDataFrame(EXAMPLE, CHANGE_FEED), runs)
    assert summary(replayed) == EXPECTED
    assert {(r._commit_version <= 2, r.applied_run) for r in replayed.collect()} == {(True, 1), (False, 2)}


def test_closed_rows_without_a_successor_are_reported(spark):
    """Made-up histories: of a closed row, the end must be the start of a later row."""
    from tidemark.sources.schemas import HISTORY

    def row(key, start, end, current, number):
        return (key, "M", "M C", "C", "f", "n", None, start, end, current, number, 1)

    rows = [row(1, T1, T2, False, 1), row(1, T2, None, True, 2),           # sound
            row(2, T1, None, False, 3), row(2, T2, None, True, 4),         # closed without an end
            row(3, None, T2, False, 5), row(3, T2, None, True, 6),         # closed without a start
            row(4, T1, T3, False, 7), row(4, T2, None, True, 8),           # ends where no row starts
            row(5, T1, T3, True, 9)]                                       # current, though it has an end
    got = {tuple(r) for r in scd2.check_history(spark.createDataFrame(rows, HISTORY)).collect()}
    assert got == {("broken_chain", k, 1) for k in (2, 3, 4)} | {("flag_mismatch", k, 1) for k in (2, 5)}
