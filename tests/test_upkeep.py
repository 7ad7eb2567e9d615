"""The commit log, checks across stores, history repair and freshness, against plain Python."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tidemark.operators import audit, scd2
from tidemark.operators.audit import freshness_by_day, reconcile
from tidemark.sources.schemas import CHANGE_FEED, FEATURES, HISTORY
from tidemark.sources.tables import read_table

T = datetime(2025, 1, 1, 2)
DAY = timedelta(days=1)


def feature(key, news, at=T):
    return (key, "M", "M C", "C", "f", news, at)


def test_reconcile_names_each_problem(spark):
    change = lambda key, news, kind, version: (*feature(key, news), kind, version, T, T)
    feed = spark.createDataFrame([
        change(1, "a", "insert", 1), change(1, "a", "insert", 1), change(2, "a", "insert", 1), change(2, "b", "update_postimage", 2),
        change(3, "a", "insert", 1), change(3, "a", "delete", 2), change(4, "a", "insert", 1), change(5, None, "insert", 1),
        change(None, "a", "insert", 3), change(6, "a", "insert", 9)], CHANGE_FEED)
    features = spark.createDataFrame([feature(1, "a"), feature(2, "a"), feature(3, "a"), feature(5, None), feature(5, None),
                                      feature(6, "a"), feature(None, "x")], FEATURES)
    row = lambda key, news, current=True: (*feature(key, news), T, None, current, key, 2)
    history = spark.createDataFrame([row(1, "a"), row(1, "z", False), row(2, "b"), row(3, "a"), row(4, "A"), row(7, "a")], HISTORY)
    assert sorted(map(tuple, reconcile(features, feed, history).collect())) == [
        ("history", 4, "different"), ("history", 5, "missing"), ("history", 7, "extra"),
        ("table", 2, "different"), ("table", 3, "extra"), ("table", 4, "missing")]
    nothing = reconcile(features.limit(0), feed.limit(0), history.limit(0))
    assert nothing.count() == 0


def test_repair_by_hand(spark):
    row = lambda key, news, start, end, current, number, version: (*feature(key, news), start, end, current, number, version)
    broken = [row(1, "b", T + DAY, None, False, 1, 2), row(1, "a", T, None, True, 1, 1), row(1, "a", T, None, True, 1, 1),
              row(2, "a", T, T - DAY, False, 1, 1), row(3, "a", T, None, True, 7, 1), row(3, "a", None, None, True, 9, 1),
              row(None, "a", T, None, True, 8, 1)]
    repair = audit.repair_history(spark.createDataFrame(broken, HISTORY))
    got = sorted((r.core_feature_id, r.core_feature_news, r.effective_end_date, r.is_current, r.surrogate_key, r.changed)
                 for r in repair.history.collect())
    assert got == [(1, "a", T + DAY, False, 1, True), (1, "b", None, True, 11, True), (2, "a", None, True, 10, True), (3, "a", None, True, 7, False)]
    assert sorted(r.reason for r in repair.quarantined.collect()) == ["core_feature_id", "effective_start_date"]
    assert audit.repair_history(scd2.empty_history(spark)).history.count() == 0


def test_freshness_day_by_day(spark, odd):
    feed = read_table(spark, odd, "change_feed")
    rows = [r for r in feed.collect()]
    versions = defaultdict(list)
    for r in rows:
        if r.core_feature_id is not None and r._change_type != "update_preimage":
            versions[r.core_feature_id].append(r)
    first, last = (pick(r._commit_timestamp for r in rows).date() for pick in (min, max))
    want, day = {}, first
    while day <= last:
        end, counts = datetime(day.year, day.month, day.day) + DAY, Counter()
        for changes in versions.values():
            known = [r for r in changes if r._commit_timestamp < end]
            top = max((r._commit_version for r in known), default=None)
            images = [r for r in known if r._commit_version == top and r._change_type != "delete"]
            news = max((r.news_updated for r in images if r.news_updated), default=None)
            counts["tracked"] += bool(images)
            counts["stale"] += bool(images) and (news is None or end - news > 30 * DAY)
        want[day] = (counts["tracked"], counts["stale"])
        day += DAY
    assert {r.day: (r.tracked, r.stale) for r in freshness_by_day(feed).collect()} == want
    assert freshness_by_day(feed.limit(0)).count() == 0


def test_news_is_stale_after_thirty_whole_days(spark):
    midnight = datetime(2025, 1, 1)
    rows = [(*feature(1, "a", midnight), "insert", 1, T, T), (*feature(2, "a", midnight + DAY), "insert", 40, T + 40 * DAY, T)]
    got = {r.day: (r.tracked, r.stale) for r in freshness_by_day(spark.createDataFrame(rows, CHANGE_FEED)).collect()}
    assert len(got) == 41  # days without commits too
    assert got[datetime(2025, 1, 30).date()] == (1, 0) and got[datetime(2025, 1, 31).date()] == (1, 1)
    assert got[datetime(2025, 2, 10).date()] == (2, 2)
