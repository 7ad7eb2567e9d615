"""Jobs without reference SQL, checked against brute-force Python over the same rows
(maker folding needs Unicode compatibility normalisation), within the stated error for
the approximate ones, and for exact repeatability for seeding."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from oracle import rows_of_sql
from tidemark.functions.text import fold_name
from tidemark.plans import answer_jobs, feed_jobs, table_jobs


def fold(s):
    return " ".join(unicodedata.normalize("NFKC", s).split()).lower()


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def first_text(content):
    for block in content or []:
        if block["text"] is not None:
            return block["text"]
    return None


def test_fold_name_handles_odd_spellings():
    # Made-up maker spellings with a non-breaking space, a double space and case.
    assert fold_name("\u00a0Caldra\u00a0 EV ") == "caldra ev"
    assert fold_name("CALDRA  ev") == "caldra ev"
    assert fold_name(None) is None


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_maker_name_variants(spark, request, which):
    root = request.getfixturevalue(which)
    counts = Counter(r["car_manufacturer"] for r in table(root, "features") if r["car_manufacturer"] is not None)
    spellings = defaultdict(set)
    for s in counts:
        spellings[fold(s)].add(s)
    expected = {(fold(s), s, n) for s, n in counts.items() if len(spellings[fold(s)]) >= 2}
    got = {tuple(r) for r in table_jobs.maker_name_variants(spark, root).collect()}
    assert got == expected


def test_maker_activity_by_month(spark, odd):
    seen, groups = set(), defaultdict(lambda: [0, set()])
    for r in table(odd, "change_feed"):
        if r["_change_type"] != "update_postimage":
            continue
        ident = tuple((k, v) for k, v in r.items() if k != "arrived_at")
        if ident in seen:
            continue
        seen.add(ident)
        maker = fold(r["car_manufacturer"]) if r["car_manufacturer"] else ""
        at = r["_commit_timestamp"].astimezone(timezone.utc)
        g = groups[(maker, at.date().replace(day=1))]
        g[0] += 1
        if r["core_feature_id"] is not None:
            g[1].add(r["core_feature_id"])
    expected = {(m, d, n, len(k)) for (m, d), (n, k) in groups.items()}
    got = {tuple(r) for r in feed_jobs.maker_activity_by_month(spark, odd).collect()}
    assert got == expected


def test_error_rate_by_maker(spark, odd):
    makers = defaultdict(set)
    for r in table(odd, "features"):
        if r["core_feature_id"] is not None:
            makers[r["core_feature_id"]].add(fold(r["car_manufacturer"]) if r["car_manufacturer"] else None)
    stats = defaultdict(lambda: [0, 0])
    for r in table(odd, "raw_responses"):
        key = r["core_feature_id"]
        if key is None or len(makers.get(key, ())) != 1:
            continue
        (maker,) = makers[key]
        text = first_text(r["content"])
        failed = r["error"] is not None or (text is not None and "Error:" in text)
        stats[maker][0] += 1
        stats[maker][1] += int(failed)
    expected = {(m, a, f, f / a) for m, (a, f) in stats.items()}
    got = {tuple(r) for r in answer_jobs.error_rate_by_maker(spark, odd).collect()}
    assert got == expected


def test_approx_distinct_keys_per_day_within_error(spark, sf001):
    _, exact = rows_of_sql(sf001, feed_jobs.EXACT_DISTINCT_KEYS_PER_DAY_SQL)
    exact = {day: n for day, n in exact}
    got = {r.day: r.keys_estimate for r in feed_jobs.approx_distinct_keys_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (3 if n < 100 else 0.03 * n), (day, n, got[day])


def test_approx_news_length_quantiles_within_rank_error(spark, odd):
    lengths = sorted(len(r["core_feature_news"]) for r in table(odd, "features") if r["core_feature_news"] is not None)
    n = len(lengths)
    rows = feed_jobs.approx_news_length_quantiles(spark, odd).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.max_length == lengths[-1]
        lo = sum(1 for x in lengths if x < r.length_estimate)
        hi = sum(1 for x in lengths if x <= r.length_estimate)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_heavy_keys_bounds(spark, odd):
    counts = Counter(r["core_feature_id"] for r in table(odd, "change_feed"))
    n = sum(counts.values())
    got = {r.core_feature_id: r.rows_estimate for r in feed_jobs.approx_heavy_keys(spark, odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def test_seed_table_is_repeatable_and_follows_the_catalog(spark, sf0001):
    first = table_jobs.seed_feature_table(spark, sf0001)
    second = table_jobs.seed_feature_table(spark, sf0001)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    assert [r[0] for r in a] == list(range(1, 101))
    catalog = {r["car_manufacturer"]: r for r in table(sf0001, "feature_catalog")}
    as_of = datetime(2026, 1, 1)
    for key, maker, name, model, feature, note, updated in a:
        assert model in catalog[maker]["models"]
        assert name == f"{maker} {model}"
        assert feature in note
        assert (as_of - updated) in {timedelta(days=d) for d in range(31)}
