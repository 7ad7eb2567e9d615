"""Change-feed jobs: read, clean, rebuild snapshots from, and audit the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import jaccard, with_folded, word_set
from tidemark.functions.timeutil import utc_date, utc_ts
from tidemark.operators import feed as ops
from tidemark.operators import reports
from tidemark.operators.ranges import values_in_ranges
from tidemark.operators.windows import over_earlier, previous_source_value
from tidemark.session import cut_lineage, materialize, new_location
from tidemark.sources.schemas import CHANGE_COLUMNS, CHANGE_TYPES, FEATURE_COLUMNS, KEY, VALUE_COLUMNS
from tidemark.sources.schemas import CHANGE_FEED
from tidemark.sources.tables import publish_versions, range_for_partitioned_write, read_table, replace_version

_IDENTITY_SQL = ("core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, "
                 "news_updated, _change_type, _commit_version, _commit_timestamp")
_FEATURES_SQL = ("core_feature_id, car_manufacturer, car_name, car_model, core_feature, core_feature_news, "
                 "news_updated")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change from the middle version (largest // 2) onward, as stored."""
    feed = read_table(spark, root, "change_feed")
    top = ops.max_version(feed)
    start = (top // 2) if top is not None else 0
    return ops.read_changes(feed, start)


READ_CHANGES_SQL = """
SELECT * FROM change_feed WHERE _commit_version >= (SELECT max(_commit_version) // 2 FROM change_feed)
"""


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Newest committed version and its commit time."""
    return ops.latest_version(read_table(spark, root, "change_feed"))


LATEST_VERSION_SQL = """
SELECT max(_commit_version) AS latest_version,
       max(_commit_timestamp) FILTER (WHERE _commit_version = (SELECT max(_commit_version) FROM change_feed))
         AS committed_at
FROM change_feed
"""


def new_images(spark: SparkSession, root: str) -> DataFrame:
    """Insert and post-image rows, all columns, repeats kept."""
    return ops.new_images(read_table(spark, root, "change_feed"))


NEW_IMAGES_SQL = "SELECT * FROM change_feed WHERE _change_type IN ('insert', 'update_postimage')"


def dedupe_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per change with its earliest arrival."""
    return ops.dedupe_changes(read_table(spark, root, "change_feed"))


DEDUPE_CHANGE_FEED_SQL = f"""
SELECT {_IDENTITY_SQL}, min(arrived_at) AS arrived_at FROM change_feed GROUP BY ALL
"""


def snapshot_at_version(spark: SparkSession, root: str) -> DataFrame:
    """The table right after the middle version, rebuilt from the feed alone."""
    feed = read_table(spark, root, "change_feed")
    top = ops.max_version(feed)
    return ops.snapshot_at_version(feed, top // 2 if top is not None else None)


def _deciding_sql(where: str) -> str:
    return f"""
WITH r AS (
  SELECT *, CASE WHEN _change_type = 'delete' THEN 0 ELSE 1 END AS img FROM change_feed
  WHERE core_feature_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete') AND {where}),
d AS (SELECT *, row_number() OVER (PARTITION BY core_feature_id ORDER BY _commit_version DESC, img DESC,
        car_manufacturer DESC NULLS LAST, car_name DESC NULLS LAST, car_model DESC NULLS LAST,
        core_feature DESC NULLS LAST, core_feature_news DESC NULLS LAST, news_updated DESC NULLS LAST) AS rn
      FROM r)
"""


SNAPSHOT_AT_VERSION_SQL = _deciding_sql(
    "_commit_version <= (SELECT max(_commit_version) // 2 FROM change_feed)") + f"""
SELECT {_FEATURES_SQL} FROM d WHERE rn = 1 AND _change_type <> 'delete'
"""


def snapshot_at_time(spark: SparkSession, root: str, at: str = "2025-07-01 00:00:00") -> DataFrame:
    """The table as it stood at a commit time, rebuilt from the feed alone."""
    return ops.snapshot_at_time(read_table(spark, root, "change_feed"), utc_ts(at))


SNAPSHOT_AT_TIME_SQL = _deciding_sql("_commit_timestamp <= TIMESTAMPTZ '2025-07-01 00:00:00+00'") + f"""
SELECT {_FEATURES_SQL} FROM d WHERE rn = 1 AND _change_type <> 'delete'
"""


def compact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Net last change per key as one upsert-or-delete batch."""
    return ops.compact_changes(read_table(spark, root, "change_feed"))


COMPACT_CHANGE_FEED_SQL = _deciding_sql("true") + """
SELECT core_feature_id, CASE WHEN _change_type = 'delete' THEN 'delete' ELSE 'upsert' END AS op,
       car_manufacturer, car_name, car_model, core_feature, core_feature_news, news_updated,
       _commit_version, _commit_timestamp
FROM d WHERE rn = 1
"""


def validate_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the feed's rules, by rule, key and version."""
    # The de-duplicated feed feeds four rule branches; store it once instead of
    # re-reading and re-shuffling the whole feed in each.
    feed = cut_lineage(ops.distinct_changes(read_table(spark, root, "change_feed")), "feed-distinct")
    return check_feed(feed)


def check_feed(feed: DataFrame) -> DataFrame:
    """Rule violations of de-duplicated feed rows (see ``validate_change_feed``)."""
    t = F.col("_change_type")
    by_kv = feed.groupBy(KEY, "_commit_version").agg(
        F.sum(F.when(t == "update_preimage", 1).otherwise(0)).alias("pre"),
        F.sum(F.when(t == "update_postimage", 1).otherwise(0)).alias("post"),
        F.sum(F.when(t.isin("insert", "update_postimage"), 1).otherwise(0)).alias("images"),
        F.sum(F.when(~t.isin(*CHANGE_TYPES) | t.isNull(), 1).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col(KEY).isNull() & t.isin("update_preimage", "update_postimage", "delete"), 1)
              .otherwise(0)).alias("nullk"),
    )
    bad_type = by_kv.where(F.col("bad") > 0).select(F.lit("bad_type").alias("rule"), KEY, "_commit_version",
                                                   F.col("bad").alias("rows"))
    null_key = by_kv.where(F.col("nullk") > 0).select(F.lit("null_key").alias("rule"), KEY, "_commit_version",
                                                     F.col("nullk").alias("rows"))
    unpaired = by_kv.where((F.col("pre") > 0) != (F.col("post") > 0)).select(
        F.lit("unpaired").alias("rule"), KEY, "_commit_version", (F.col("pre") + F.col("post")).alias("rows"))
    many = by_kv.where(F.col("images") > 1).select(F.lit("many_images").alias("rule"), KEY, "_commit_version",
                                                   F.col("images").alias("rows"))
    # stale_preimage: a pre-image or delete whose values differ from the key's latest
    # earlier new image (versions strictly below; same-version images sort after it).
    keyed = feed.where(F.col(KEY).isNotNull() & t.isin("insert", "update_preimage", "update_postimage", "delete"))
    keyed = keyed.select(
        KEY, "_commit_version", t.alias("_change_type"),
        F.when(t.isin("insert", "update_postimage"), 1).otherwise(0).alias("_is_img"),
        F.struct(*VALUE_COLUMNS).alias("_vals"))
    keyed = keyed.withColumn("_src", F.col("_is_img") == 1)
    prev = previous_source_value(keyed, KEY, ["_commit_version", "_is_img", "_vals"], "_vals", "_src",
                                 "_prev", block_of="_commit_version")
    stale = (prev.where(F.col("_change_type").isin("update_preimage", "delete") & F.col("_prev").isNotNull()
                        & ~F.col("_vals").eqNullSafe(F.col("_prev")))
                 .groupBy(KEY, "_commit_version").agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("stale_preimage").alias("rule"), KEY, "_commit_version", "rows"))
    per_version = feed.groupBy("_commit_version").agg(
        F.min("_commit_timestamp").alias("lo"), F.max("_commit_timestamp").alias("hi"),
        F.count(F.lit(1)).alias("rows"))
    time_order = (over_earlier(per_version, F.col("_commit_version"), "hi", "_prev_hi")
                  .where(F.col("lo") < F.col("_prev_hi"))
                  .select(F.lit("time_order").alias("rule"), F.lit(None).cast("long").alias(KEY),
                          "_commit_version", "rows"))
    out = bad_type
    for part in (null_key, unpaired, many, stale, time_order):
        out = out.unionByName(part)
    return out.select("rule", KEY, "_commit_version", F.col("rows").cast("long"))


VALIDATE_CHANGE_FEED_SQL = f"""
WITH f AS (SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed),
kv AS (
  SELECT core_feature_id, _commit_version,
         count(*) FILTER (WHERE _change_type = 'update_preimage') AS pre,
         count(*) FILTER (WHERE _change_type = 'update_postimage') AS post,
         count(*) FILTER (WHERE _change_type IN ('insert', 'update_postimage')) AS images,
         count(*) FILTER (WHERE _change_type IS NULL OR _change_type NOT IN
                          ('insert', 'update_preimage', 'update_postimage', 'delete')) AS bad,
         count(*) FILTER (WHERE core_feature_id IS NULL AND _change_type IN
                          ('update_preimage', 'update_postimage', 'delete')) AS nullk
  FROM f GROUP BY core_feature_id, _commit_version),
k AS (
  SELECT *, CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE 0 END AS is_img
  FROM f WHERE core_feature_id IS NOT NULL
    AND _change_type IN ('insert', 'update_preimage', 'update_postimage', 'delete')),
p AS (
  SELECT k.*, (SELECT struct_pack(a := i.car_manufacturer, b := i.car_name, c := i.car_model,
                                  d := i.core_feature, e := i.core_feature_news, g := i.news_updated)
               FROM k i WHERE i.core_feature_id = k.core_feature_id AND i.is_img = 1
                 AND i._commit_version < k._commit_version
               ORDER BY i._commit_version DESC, i.car_manufacturer DESC NULLS LAST, i.car_name DESC NULLS LAST,
                        i.car_model DESC NULLS LAST, i.core_feature DESC NULLS LAST,
                        i.core_feature_news DESC NULLS LAST, i.news_updated DESC NULLS LAST LIMIT 1) AS prev
  FROM k WHERE _change_type IN ('update_preimage', 'delete')),
v AS (
  SELECT _commit_version, min(_commit_timestamp) AS lo, max(_commit_timestamp) AS hi, count(*) AS rows
  FROM f GROUP BY _commit_version),
vo AS (SELECT *, max(hi) OVER (ORDER BY _commit_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ph
       FROM v)
SELECT 'bad_type' AS rule, core_feature_id, _commit_version, bad AS rows FROM kv WHERE bad > 0
UNION ALL SELECT 'null_key', core_feature_id, _commit_version, nullk FROM kv WHERE nullk > 0
UNION ALL SELECT 'unpaired', core_feature_id, _commit_version, pre + post FROM kv WHERE (pre > 0) <> (post > 0)
UNION ALL SELECT 'many_images', core_feature_id, _commit_version, images FROM kv WHERE images > 1
UNION ALL SELECT 'stale_preimage', core_feature_id, _commit_version, count(*) FROM p
  WHERE prev IS NOT NULL AND struct_pack(a := car_manufacturer, b := car_name, c := car_model, d := core_feature,
                                         e := core_feature_news, g := news_updated) IS DISTINCT FROM prev
  GROUP BY core_feature_id, _commit_version
UNION ALL SELECT 'time_order', NULL, _commit_version, rows FROM vo WHERE lo < ph
"""


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed after rows of a later version, which a version cursor would skip."""
    return ops.late_rows(read_table(spark, root, "change_feed"))


LATE_FEED_ROWS_SQL = """
WITH v AS (SELECT _commit_version, min(arrived_at) AS first_arrival FROM change_feed GROUP BY 1),
s AS (SELECT *, min(first_arrival) OVER (ORDER BY _commit_version DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_first FROM v)
SELECT c.core_feature_id, c._commit_version, c._change_type, c.arrived_at,
       CAST(floor((epoch_us(c.arrived_at) - epoch_us(c._commit_timestamp)) / 1000000) AS BIGINT) AS delay_seconds,
       (SELECT max(v2._commit_version) FROM v v2 WHERE v2.first_arrival < c.arrived_at) AS overtaken_by
FROM change_feed c JOIN s ON c._commit_version = s._commit_version
WHERE s.later_first < c.arrived_at
"""


def feed_version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of versions missing between the feed's first and last version."""
    return ops.version_gaps(read_table(spark, root, "change_feed"))


FEED_VERSION_GAPS_SQL = """
WITH v AS (SELECT DISTINCT _commit_version FROM change_feed),
g AS (SELECT _commit_version, lag(_commit_version) OVER (ORDER BY _commit_version) AS prev FROM v)
SELECT prev + 1 AS first_missing, _commit_version - 1 AS last_missing, _commit_version - prev - 1 AS missing
FROM g WHERE _commit_version - prev > 1
"""


def preview_changes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` changes in a repeatable order, numbered from 1."""
    feed = read_table(spark, root, "change_feed")
    type_rank = F.coalesce(F.array_position(F.array(*[F.lit(t) for t in CHANGE_TYPES]), F.col("_change_type")),
                           F.lit(len(CHANGE_TYPES) + 1))
    order = [F.col("_commit_version").asc(), F.col(KEY).asc_nulls_first(), type_rank.asc(),
             F.col("arrived_at").asc(), F.col("core_feature_news").asc_nulls_first()]
    return reports.preview_rows(feed.select(*CHANGE_COLUMNS), order, n)


PREVIEW_CHANGES_SQL = """
SELECT CAST(row_number() OVER o AS INTEGER) AS pos, * FROM change_feed
WINDOW o AS (ORDER BY _commit_version, core_feature_id NULLS FIRST,
             CASE _change_type WHEN 'insert' THEN 1 WHEN 'update_preimage' THEN 2 WHEN 'update_postimage' THEN 3
                               WHEN 'delete' THEN 4 ELSE 5 END, arrived_at, core_feature_news NULLS FIRST)
QUALIFY row_number() OVER o <= 10
"""


def capture_changes(spark: SparkSession, root: str, before_time: str = "2025-07-01 00:00:00",
                    committed_at: str = "2026-01-01 04:00:00") -> DataFrame:
    """Diff the table as of a past version against the live table into one new version,
    appended to a new feed folder in one write; rejected keys go to a side output."""
    feed = read_table(spark, root, "change_feed")
    features = read_table(spark, root, "features")
    marks = feed.agg(F.max(F.when(F.col("_commit_timestamp") < utc_ts(before_time), F.col("_commit_version"))),
                     F.max("_commit_version")).first()
    cut, top = marks[0], marks[1] or 0
    before = ops.snapshot_at_version(feed, cut)
    captured = ops.capture_changes(before, features, top + 1, utc_ts(committed_at))
    path = new_location(spark, "feed-capture")
    replace_version(captured.changes, path, top + 1)
    materialize(spark, captured.rejected, "feed-capture-rejected")
    cols = FEATURE_COLUMNS + ["_change_type", "_commit_version", "_commit_timestamp"]
    return spark.read.parquet(path).select(*[F.col(c).cast(CHANGE_FEED[c].dataType) for c in cols])


CAPTURE_CHANGES_SQL = _deciding_sql(
    "_commit_version <= (SELECT max(_commit_version) FROM change_feed "
    "WHERE _commit_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00')") + f"""
, b0 AS (SELECT {_FEATURES_SQL} FROM d WHERE rn = 1 AND _change_type <> 'delete'),
a0 AS (SELECT DISTINCT * FROM features),
a1 AS (SELECT * FROM a0 WHERE core_feature_id IN
        (SELECT core_feature_id FROM a0 WHERE core_feature_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
j AS (SELECT coalesce(a.core_feature_id, b.core_feature_id) AS k, a.core_feature_id AS ak,
             b.core_feature_id AS bk, a, b
      FROM a1 a FULL OUTER JOIN b0 b ON a.core_feature_id = b.core_feature_id),
rows AS (
  SELECT k, a AS img, 'insert' AS t FROM j WHERE bk IS NULL
  UNION ALL SELECT k, b, 'delete' FROM j WHERE ak IS NULL
  UNION ALL SELECT k, b, 'update_preimage' FROM j WHERE ak IS NOT NULL AND bk IS NOT NULL
    AND (a.car_manufacturer, a.car_name, a.car_model, a.core_feature, a.core_feature_news, a.news_updated)
        IS DISTINCT FROM (b.car_manufacturer, b.car_name, b.car_model, b.core_feature, b.core_feature_news,
                          b.news_updated)
  UNION ALL SELECT k, a, 'update_postimage' FROM j WHERE ak IS NOT NULL AND bk IS NOT NULL
    AND (a.car_manufacturer, a.car_name, a.car_model, a.core_feature, a.core_feature_news, a.news_updated)
        IS DISTINCT FROM (b.car_manufacturer, b.car_name, b.car_model, b.core_feature, b.core_feature_news,
                          b.news_updated))
SELECT k AS core_feature_id, img.car_manufacturer, img.car_name, img.car_model, img.core_feature,
       img.core_feature_news, img.news_updated, t AS _change_type,
       (SELECT max(_commit_version) FROM change_feed) + 1 AS _commit_version,
       TIMESTAMPTZ '2026-01-01 04:00:00+00' AS _commit_timestamp
FROM rows
"""


def ingest_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load raw feed files into a clean feed: declared schema, invalid rows quarantined
    with a reason, redeliveries dropped, stored with one folder per version.

    The clean rows are stored in version order first. The versions are published from there,
    and the result is read from there, since opening a file per version takes far longer.
    """
    raw = read_table(spark, root, "change_feed")
    clean, quarantine = ops.clean_feed(raw)
    materialize(spark, quarantine, "feed-quarantine")
    ordered = range_for_partitioned_write(clean, ["_commit_version", KEY]).sortWithinPartitions("_commit_version")
    stored = cut_lineage(ordered, "feed-clean-rows")
    publish_versions(stored, new_location(spark, "feed-clean"))
    return stored


INGEST_CHANGE_FEED_SQL = f"""
SELECT {_IDENTITY_SQL}, min(arrived_at) AS arrived_at FROM change_feed
WHERE _change_type IN ('insert', 'update_preimage', 'update_postimage', 'delete')
  AND _commit_version IS NOT NULL AND _commit_timestamp IS NOT NULL
  AND NOT (core_feature_id IS NULL AND _change_type IN ('update_preimage', 'update_postimage', 'delete'))
GROUP BY ALL
"""


def most_updated_features(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The keys whose news changed in the most versions, ranked."""
    feed = read_table(spark, root, "change_feed")
    post = feed.where((F.col("_change_type") == "update_postimage") & F.col(KEY).isNotNull())
    per_key = post.groupBy(KEY).agg(
        F.count_distinct("_commit_version").alias("updates"),
        F.max(F.struct("_commit_version", "core_feature")).alias("_last"),
        F.max("_commit_timestamp").alias("last_update"))
    ranked = per_key.orderBy(F.col("updates").desc(), F.col(KEY).asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("updates").desc(), F.col(KEY).asc()))
    return ranked.select(rank.cast("int").alias("rank"), KEY, F.col("_last.core_feature").alias("core_feature"),
                         "updates", "last_update")


MOST_UPDATED_FEATURES_SQL = """
WITH p AS (SELECT * FROM change_feed WHERE _change_type = 'update_postimage' AND core_feature_id IS NOT NULL),
k AS (SELECT core_feature_id, count(DISTINCT _commit_version) AS updates,
             arg_max(core_feature, struct_pack(v := _commit_version, f := core_feature)) AS core_feature,
             max(_commit_timestamp) AS last_update
      FROM p GROUP BY core_feature_id)
SELECT CAST(row_number() OVER (ORDER BY updates DESC, core_feature_id) AS INTEGER) AS rank,
       core_feature_id, core_feature, updates, last_update
FROM k ORDER BY updates DESC, core_feature_id LIMIT 20
"""


def maker_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """News updates per folded maker and UTC month."""
    feed = read_table(spark, root, "change_feed")
    post = ops.distinct_changes(feed.where(F.col("_change_type") == "update_postimage"))
    folded = with_folded(post.select(KEY, "car_manufacturer", "_commit_timestamp"), "car_manufacturer", "_m")
    rows = folded.select(KEY, F.coalesce(F.col("_m"), F.lit("")).alias("maker"),
                         F.trunc(utc_date("_commit_timestamp"), "month").alias("month"))
    return rows.groupBy("maker", "month").agg(F.count(F.lit(1)).alias("updates"),
                                              F.count_distinct(KEY).alias("keys"))


def deleted_keys_still_current(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose last change is a delete but whose history still has a current row."""
    feed = read_table(spark, root, "change_feed")
    history = read_table(spark, root, "feature_history")
    last = ops.deciding_rows(feed).where(F.col("_change_type") == "delete")
    current = (history.where((F.col("is_current") == F.lit(True)) & F.col(KEY).isNotNull())
                      .groupBy(KEY).agg(F.count(F.lit(1)).alias("current_rows")))
    return last.join(current, KEY).select(KEY, F.col("_commit_version").alias("deleted_version"),
                                          F.col("_commit_timestamp").alias("deleted_at"), "current_rows")


DELETED_KEYS_STILL_CURRENT_SQL = _deciding_sql("true") + """
SELECT d.core_feature_id, d._commit_version AS deleted_version, d._commit_timestamp AS deleted_at,
       count(*) AS current_rows
FROM d JOIN feature_history h ON h.core_feature_id = d.core_feature_id AND h.is_current
WHERE d.rn = 1 AND d._change_type = 'delete'
GROUP BY ALL
"""


def run_versions(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, version) for every version of ``rows`` inside an attempt's committed range.

    Only versions that exist are listed, however many numbers a range spans."""
    versions = rows.select("_commit_version").distinct()
    return values_in_ranges(versions, runs.select("run_id", "first_version", "last_version"), "first_version", "last_version"
                            ).select("run_id", "_commit_version").distinct()


def changes_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Commits, changed keys and change rows each daily run put into the feed."""
    feed = ops.distinct_changes(read_table(spark, root, "change_feed"))
    runs = read_table(spark, root, "refresh_runs")
    rv = run_versions(feed, runs)
    t = F.col("_change_type")
    joined = feed.join(rv, "_commit_version")
    per_run = joined.groupBy("run_id").agg(
        F.count_distinct("_commit_version").alias("versions"),
        F.count_distinct(F.when(t.isin("insert", "update_postimage", "delete"), F.col(KEY))).alias("keys_changed"),
        F.count(F.when(t == "update_postimage", 1)).alias("updates"),
        F.count(F.when(t == "insert", 1)).alias("inserts"),
        F.count(F.when(t == "delete", 1)).alias("deletes"))
    all_runs = runs.select("run_id").distinct()
    out = all_runs.join(per_run, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ["versions", "keys_changed", "updates", "inserts", "deletes"]])


CHANGES_PER_RUN_SQL = f"""
WITH f AS (SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed),
rv AS (SELECT DISTINCT run_id, unnest(range(first_version, last_version + 1)) AS v FROM refresh_runs
       WHERE first_version IS NOT NULL AND last_version IS NOT NULL),
j AS (SELECT rv.run_id, f.* FROM f JOIN rv ON f._commit_version = rv.v),
a AS (SELECT run_id, count(DISTINCT _commit_version) AS versions,
             count(DISTINCT CASE WHEN _change_type IN ('insert', 'update_postimage', 'delete')
                                 THEN core_feature_id END) AS keys_changed,
             count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
             count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
             count(*) FILTER (WHERE _change_type = 'delete') AS deletes
      FROM j GROUP BY run_id)
SELECT r.run_id, coalesce(versions, 0) AS versions, coalesce(keys_changed, 0) AS keys_changed,
       coalesce(updates, 0) AS updates, coalesce(inserts, 0) AS inserts, coalesce(deletes, 0) AS deletes
FROM (SELECT DISTINCT run_id FROM refresh_runs) r LEFT JOIN a ON r.run_id = a.run_id
"""


def run_commit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each attempt's recorded state against the versions that reached the feed."""
    feed = read_table(spark, root, "change_feed")
    runs = read_table(spark, root, "refresh_runs").where(F.col("first_version").isNotNull())
    present = feed.select("_commit_version").distinct()
    claimed = runs.select("run_id", "attempt", "state", "first_version", "last_version")
    hits = values_in_ranges(present, claimed, "first_version", "last_version")
    found = (hits.unionByName(claimed, allowMissingColumns=True)
                 .groupBy(*claimed.columns).agg(F.count("_commit_version").alias("found")))
    claimed_n = (F.col("last_version") - F.col("first_version") + 1)
    problem = (F.when(F.col("state") != "SUCCEEDED", "partial_commit")
                .when(F.col("found") < claimed_n, "missing_versions").otherwise("ok"))
    return found.select("run_id", "attempt", "state", claimed_n.cast("long").alias("claimed"),
                        F.col("found").cast("long"), problem.alias("problem"))


RUN_COMMIT_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT _commit_version AS v FROM change_feed)
SELECT r.run_id, r.attempt, r.state, r.last_version - r.first_version + 1 AS claimed,
       (SELECT count(*) FROM p WHERE p.v BETWEEN r.first_version AND r.last_version) AS found,
       CASE WHEN r.state <> 'SUCCEEDED' THEN 'partial_commit'
            WHEN (SELECT count(*) FROM p WHERE p.v BETWEEN r.first_version AND r.last_version)
                 < r.last_version - r.first_version + 1 THEN 'missing_versions'
            ELSE 'ok' END AS problem
FROM refresh_runs r WHERE r.first_version IS NOT NULL
"""


def near_unchanged_updates(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Updates whose new news is almost the previous text (word-set Jaccard >= threshold)."""
    feed = ops.distinct_changes(read_table(spark, root, "change_feed").where(F.col(KEY).isNotNull()))
    keys = [KEY, "_commit_version"]
    post = feed.where(F.col("_change_type") == "update_postimage").select(
        *keys, F.col("core_feature_news").alias("_new"))
    pre = feed.where(F.col("_change_type") == "update_preimage").select(
        *keys, F.col("core_feature_news").alias("_old"))
    pairs = post.join(pre, keys).where(F.col("_new").isNotNull() & F.col("_old").isNotNull()
                                       & (F.col("_new") != F.col("_old")))
    scored = pairs.select(*keys, jaccard(word_set("_new"), word_set("_old")).alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(threshold))


NEAR_UNCHANGED_UPDATES_SQL = f"""
WITH f AS (SELECT DISTINCT {_IDENTITY_SQL} FROM change_feed WHERE core_feature_id IS NOT NULL),
p AS (SELECT a.core_feature_id, a._commit_version,
             list_distinct(regexp_extract_all(lower(a.core_feature_news), '[\\pL\\pN]+')) AS n,
             list_distinct(regexp_extract_all(lower(b.core_feature_news), '[\\pL\\pN]+')) AS o
      FROM f a JOIN f b ON a.core_feature_id = b.core_feature_id AND a._commit_version = b._commit_version
      WHERE a._change_type = 'update_postimage' AND b._change_type = 'update_preimage'
        AND a.core_feature_news IS NOT NULL AND b.core_feature_news IS NOT NULL
        AND a.core_feature_news <> b.core_feature_news),
s AS (SELECT core_feature_id, _commit_version,
             CASE WHEN len(list_distinct(n || o)) = 0 THEN 1.0
                  ELSE len(list_intersect(n, o)) / len(list_distinct(n || o)) END AS similarity FROM p)
SELECT * FROM s WHERE similarity >= 0.8
"""


def approx_distinct_keys_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct changed keys per UTC commit day (HyperLogLog++)."""
    feed = read_table(spark, root, "change_feed")
    rows = feed.where(F.col("_change_type").isin("insert", "update_postimage", "delete"))
    return (rows.groupBy(utc_date("_commit_timestamp").alias("day"))
                .agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("keys_estimate")))


# Exact distinct changed keys per day, the figure the estimate approximates.
EXACT_DISTINCT_KEYS_PER_DAY_SQL = """
SELECT CAST(_commit_timestamp AS DATE) AS day, CAST(count(DISTINCT core_feature_id) AS DOUBLE) AS keys_estimate
FROM change_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete') GROUP BY 1
"""


def approx_heavy_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the feed's rows, with their counts.

    One grouped count, combined before the shuffle, so heavy keys cost no more than others.
    """
    feed = read_table(spark, root, "change_feed").select(KEY)
    n = max(feed.count(), 1)
    counted = feed.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows_estimate"))
    return (counted.where(F.col("rows_estimate") >= F.lit(share * n))
                   .select(KEY, "rows_estimate", (F.col("rows_estimate") / F.lit(float(n))).alias("share_estimate")))


APPROX_HEAVY_KEYS_SQL = """
SELECT core_feature_id, count(*) AS rows_estimate, count(*) / (SELECT count(*) FROM change_feed) AS share_estimate
FROM change_feed GROUP BY core_feature_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM change_feed)
"""


def approx_news_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of news length in code points, exact max."""
    features = read_table(spark, root, "features").where(F.col("core_feature_news").isNotNull())
    qs = [0.5, 0.9, 0.99]
    length = F.char_length("core_feature_news")
    agg = features.agg(F.percentile_approx(length, qs, accuracy).alias("_est"),
                       F.max(length).cast("long").alias("max_length"))
    return agg.select(F.posexplode("_est").alias("_i", "length_estimate"), "max_length").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("length_estimate").cast("long"), "max_length")
