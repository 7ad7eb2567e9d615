"""Feature-table jobs: seed, ingest, list work, and report on the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import fold_name_udf
from tidemark.functions.timeutil import utc_ts
from tidemark.operators import reports
from tidemark.operators.seed import flatten_catalog as flatten_items
from tidemark.operators.seed import seed_attributes
from tidemark.session import materialize, new_location, report
from tidemark.sources.schemas import FEATURE_COLUMNS, FEATURES, KEY
from tidemark.sources.tables import read_path, read_table, typed_ingest

# Surrounding white space, Unicode aware (non-breaking spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def key_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys, smallest and largest key, NULL-key rows and all rows."""
    return reports.key_stats(read_table(spark, root, "features"))


KEY_STATS_SQL = """
SELECT count(DISTINCT core_feature_id) AS keys, min(core_feature_id) AS min_key, max(core_feature_id) AS max_key,
       count(*) FILTER (WHERE core_feature_id IS NULL) AS null_rows, count(*) AS rows
FROM features
"""


def list_work_keys(spark: SparkSession, root: str) -> DataFrame:
    """The run's work list, published once to the shared folder for the enrichment step."""
    keys = materialize(spark, reports.distinct_keys(read_table(spark, root, "features")), "work-keys")
    report(spark, reports.key_stats(keys).select("keys", "min_key", "max_key"), "work-keys-report")
    return keys.orderBy(KEY)


LIST_WORK_KEYS_SQL = "SELECT DISTINCT core_feature_id FROM features WHERE core_feature_id IS NOT NULL"


def stale_features(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                   limit_days: int = 30) -> DataFrame:
    """Keys whose freshest news is older than ``limit_days`` before ``as_of`` or missing."""
    features = read_table(spark, root, "features").where(F.col(KEY).isNotNull())
    at = utc_ts(as_of)
    per_key = features.groupBy(KEY).agg(F.max("news_updated").alias("news_updated"))
    stale = per_key.where(F.col("news_updated").isNull()
                          | (F.col("news_updated") < at - F.make_dt_interval(F.lit(limit_days))))
    age = F.floor((F.unix_micros(at) - F.unix_micros("news_updated")) / F.lit(86_400_000_000)).cast("long")
    return stale.select(KEY, "news_updated", age.alias("age_days"))


STALE_FEATURES_SQL = """
WITH k AS (SELECT core_feature_id, max(news_updated) AS news_updated FROM features
           WHERE core_feature_id IS NOT NULL GROUP BY 1)
SELECT core_feature_id, news_updated,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(news_updated)) / 86400000000)
            AS BIGINT) AS age_days
FROM k WHERE news_updated IS NULL OR news_updated < TIMESTAMPTZ '2025-12-02 00:00:00+00'
"""


def duplicate_feature_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys (NULL as one group) held by more than one row, and how."""
    features = read_table(spark, root, "features")
    per_key = features.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*FEATURE_COLUMNS)).alias("distinct_rows"))
    kind = (F.when(F.col(KEY).isNull(), "null_key").when(F.col("distinct_rows") == 1, "repeated_row")
             .otherwise("conflicting_rows"))
    return per_key.where(F.col("rows") > 1).select(KEY, "rows", "distinct_rows", kind.alias("kind"))


DUPLICATE_FEATURE_KEYS_SQL = """
SELECT core_feature_id, count(*) AS rows,
       count(DISTINCT (car_manufacturer, car_name, car_model, core_feature, core_feature_news, news_updated))
         AS distinct_rows,
       CASE WHEN core_feature_id IS NULL THEN 'null_key'
            WHEN count(DISTINCT (car_manufacturer, car_name, car_model, core_feature, core_feature_news,
                                 news_updated)) = 1 THEN 'repeated_row'
            ELSE 'conflicting_rows' END AS kind
FROM features GROUP BY core_feature_id HAVING count(*) > 1
"""


def maker_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Makers written more than one way: each raw spelling with its row count.

    Rows are first counted per raw spelling (a partial aggregate), so folding and the
    variant check run on one row per spelling.
    """
    features = read_table(spark, root, "features").where(F.col("car_manufacturer").isNotNull())
    spellings = features.groupBy(F.col("car_manufacturer").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    folded = spellings.withColumn("folded", fold_name_udf(F.col("spelling")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (folded.withColumn("_variants", variants).where(F.col("_variants") >= 2)
                  .select("folded", "spelling", "rows"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """(maker, feature) pairs on only one side: in the catalog but untracked, or tracked
    but missing from the catalog."""
    catalog = read_table(spark, root, "feature_catalog")
    features = read_table(spark, root, "features")

    def trim(c: str):
        return F.regexp_replace(F.col(c), _EDGE_SPACE, "")

    cat = (catalog.select(trim("car_manufacturer").alias("car_manufacturer"),
                          F.explode("features").alias("core_feature"))
                  .select("car_manufacturer", trim("core_feature").alias("core_feature"))
                  .where(F.col("car_manufacturer").isNotNull() & F.col("core_feature").isNotNull())
                  .distinct().withColumn("_cat", F.lit(True)))
    tab = (features.select(trim("car_manufacturer").alias("car_manufacturer"),
                           trim("core_feature").alias("core_feature"))
                   .where(F.col("car_manufacturer").isNotNull() & F.col("core_feature").isNotNull())
                   .groupBy("car_manufacturer", "core_feature").agg(F.count(F.lit(1)).alias("rows")))
    both = cat.join(tab, ["car_manufacturer", "core_feature"], "full_outer")
    side = F.when(F.col("_cat").isNull(), "table_only").when(F.col("rows").isNull(), "catalog_only")
    return both.where(side.isNotNull()).select(
        "car_manufacturer", "core_feature", side.alias("side"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


CATALOG_COVERAGE_SQL = r"""
WITH cat AS (
  SELECT DISTINCT regexp_replace(car_manufacturer, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS m,
                  regexp_replace(f, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS f
  FROM (SELECT car_manufacturer, unnest(features) AS f FROM feature_catalog)
  WHERE car_manufacturer IS NOT NULL AND f IS NOT NULL),
tab AS (
  SELECT regexp_replace(car_manufacturer, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS m,
         regexp_replace(core_feature, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS f, count(*) AS n
  FROM features WHERE car_manufacturer IS NOT NULL AND core_feature IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(cat.m, tab.m) AS car_manufacturer, coalesce(cat.f, tab.f) AS core_feature,
       CASE WHEN cat.m IS NULL THEN 'table_only' ELSE 'catalog_only' END AS side, coalesce(tab.n, 0) AS rows
FROM cat FULL OUTER JOIN tab ON cat.m = tab.m AND cat.f = tab.f
WHERE cat.m IS NULL OR tab.m IS NULL
"""


def flatten_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as one numbered row per maker and feature item, in catalog order."""
    catalog = read_table(spark, root, "feature_catalog")
    return flatten_items(catalog).drop("models")


FLATTEN_CATALOG_SQL = """
WITH g AS (SELECT *, coalesce(sum(len(features)) OVER (ORDER BY group_pos ROWS BETWEEN UNBOUNDED PRECEDING
                                                        AND 1 PRECEDING), 0) AS off FROM feature_catalog),
i AS (SELECT g.*, unnest(features) AS core_feature, unnest(range(1, len(features) + 1)) AS pos FROM g)
SELECT CAST(off + pos AS BIGINT) AS item_id, group_pos, car_manufacturer, CAST(pos AS INTEGER) AS pos, core_feature,
       CAST(len(models) AS INTEGER) AS models_count
FROM i
"""


def seed_feature_table(spark: SparkSession, root: str, cap: int = 100, as_of: str = "2026-01-01 00:00:00",
                       seed: int = 42) -> DataFrame:
    """Create and fill a new feature table from the catalog: the first ``cap`` items,
    each with a chosen model, a short note and a backdated time. Rows missing a
    required field are rejected; the rest are written in one write."""
    catalog = read_table(spark, root, "feature_catalog")
    items = flatten_items(catalog).where(F.col("item_id") <= F.lit(cap))
    rows = seed_attributes(items, utc_ts(as_of), seed)
    accepted, rejected = typed_ingest(rows, ["core_feature_id", "car_manufacturer", "car_name", "car_model",
                                             "core_feature", "core_feature_news", "news_updated"])
    materialize(spark, rejected, "seed-rejected")
    path = new_location(spark, "features-seeded")
    accepted.write.parquet(path)
    seeded = read_path(spark, path, accepted.schema)
    report(spark, reports.row_count(seeded), "features-seeded-report")
    return seeded


def typed_feature_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Incoming feature rows in the declared schema; rows with a NULL field rejected."""
    features = read_table(spark, root, "features")
    typed = features.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES.fields])
    accepted, rejected = typed_ingest(typed, FEATURE_COLUMNS)
    materialize(spark, rejected, "features-rejected")
    return accepted


TYPED_FEATURE_INGEST_SQL = """
SELECT * FROM features WHERE core_feature_id IS NOT NULL AND car_manufacturer IS NOT NULL AND car_name IS NOT NULL
  AND car_model IS NOT NULL AND core_feature IS NOT NULL AND core_feature_news IS NOT NULL
  AND news_updated IS NOT NULL
"""
