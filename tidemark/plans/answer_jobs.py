"""Answer jobs: turn recorded enrichment answers into outcomes, status and table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import gate
from tidemark.functions.text import with_folded
from tidemark.functions.timeutil import utc_ts
from tidemark.operators import enrich, reports
from tidemark.operators.updates import apply_updates as apply_keyed_updates
from tidemark.operators.updates import update_where as update_rows
from tidemark.session import materialize, new_location, report
from tidemark.sources.schemas import KEY, RAW_RESPONSES
from tidemark.sources.tables import range_for_partitioned_write, read_path, read_table

# Text of the first non-NULL block of an answer, and the gate outcome, in DuckDB SQL.
_TEXT_SQL = "list_filter(content, lambda b: b.text IS NOT NULL)[1].text"
_OUTCOME_SQL = """CASE WHEN error IS NOT NULL OR contains(response_text, 'Error:') THEN 'error'
            WHEN response_text IS NULL OR response_text = '' THEN 'empty'
            WHEN contains(response_text, 'No new updates found') THEN 'no_update'
            ELSE 'updated' END"""
_RANK_SQL = ("CASE outcome WHEN 'updated' THEN 0 WHEN 'no_update' THEN 1 WHEN 'empty' THEN 2 "
             "WHEN 'error' THEN 3 END")
_GATED_SQL = f"""
t AS (SELECT *, {_TEXT_SQL} AS response_text FROM raw_responses),
g AS (SELECT *, {_OUTCOME_SQL} AS outcome FROM t)"""
# Common table expressions ending in ``c``: gated answers with their rank (rn = 1 is
# the chosen answer per key and run).
CHOSEN_SQL = _GATED_SQL + f""",
c AS (SELECT *, row_number() OVER (PARTITION BY core_feature_id, run_id ORDER BY responded_at DESC, {_RANK_SQL},
                                   response_text NULLS LAST, error NULLS LAST) AS rn
      FROM g WHERE core_feature_id IS NOT NULL)"""


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return enrich.with_text_and_outcome(read_table(spark, root, "raw_responses"))


def extract_response_text(spark: SparkSession, root: str) -> DataFrame:
    """Each raw answer's text: the first content block whose text is not NULL."""
    return enrich.extract_text(read_table(spark, root, "raw_responses"))


EXTRACT_RESPONSE_TEXT_SQL = f"""
SELECT core_feature_id, run_id, {_TEXT_SQL} AS response_text, error, responded_at FROM raw_responses
"""


def failed_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls that failed, with their messages, for a retry."""
    return enrich.failed_calls(read_table(spark, root, "raw_responses"))


FAILED_CALLS_SQL = "SELECT core_feature_id, run_id, error, responded_at FROM raw_responses WHERE error IS NOT NULL"


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """The gate outcome of every answer."""
    return enrich.classify_responses(read_table(spark, root, "raw_responses"))


CLASSIFY_RESPONSES_SQL = f"WITH {_GATED_SQL}\nSELECT core_feature_id, run_id, responded_at, response_text, outcome FROM g"


def choose_answer_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One answer per key and run when a call was retried or delivered twice."""
    answers = _answers(spark, root).where(F.col(KEY).isNotNull())
    return enrich.choose_answers(answers, [KEY, "run_id"]).select(
        KEY, "run_id", "response_text", "error", "responded_at", "outcome")


CHOOSE_ANSWER_PER_KEY_SQL = f"""WITH {CHOSEN_SQL}
SELECT core_feature_id, run_id, response_text, error, responded_at, outcome FROM c WHERE rn = 1
"""


def _chosen_for_run(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    answers = _answers(spark, root).where((F.col("run_id") == F.lit(run_id)) & F.col(KEY).isNotNull())
    return enrich.choose_answers(answers, [KEY])


def run_status(spark: SparkSession, root: str, run_id: int = 366) -> DataFrame:
    """Per answered key of a run: processed, updated and when, from one outcome."""
    return enrich.run_status(_chosen_for_run(spark, root, run_id))


RUN_STATUS_SQL = f"""WITH {CHOSEN_SQL}
SELECT core_feature_id, true AS processed, outcome = 'updated' AS updated, responded_at AS timestamp, outcome
FROM c WHERE rn = 1 AND run_id = 366
"""


def _accepted_updates(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Updated answers of a run, one per key: latest responded_at, then smallest text."""
    answers = _answers(spark, root).where((F.col("run_id") == F.lit(run_id)) & F.col(KEY).isNotNull()
                                          & (F.col("outcome") == "updated"))
    pick = F.min(F.struct((-F.unix_micros("responded_at")).alias("_t"), "response_text", "responded_at"))
    return answers.groupBy(KEY).agg(pick.alias("_p")).select(
        KEY, F.col("_p.response_text").alias("response_text"), F.col("_p.responded_at").alias("responded_at"))


NEWS_ASSIGNMENTS = {"core_feature_news": "response_text", "news_updated": "responded_at"}


def apply_updates(spark: SparkSession, root: str, run_id: int = 366) -> DataFrame:
    """The feature table with the run's accepted answers applied, written once."""
    features = read_table(spark, root, "features")
    updates = materialize(spark, _accepted_updates(spark, root, run_id), "accepted-updates")
    table = apply_keyed_updates(features, updates, NEWS_ASSIGNMENTS)
    report(spark, updated_counts(features, updates), "update-report")
    return materialize(spark, table, "features-updated")


def updated_counts(before: DataFrame, updates: DataFrame) -> DataFrame:
    """How many table rows and keys an update touches (for the job report)."""
    hit = before.join(updates.select(KEY), KEY, "left_semi")
    return hit.agg(F.count(F.lit(1)).alias("rows_updated"), F.count_distinct(KEY).alias("keys_updated"))


_APPLY_SQL = f"""WITH {_GATED_SQL},
u AS (SELECT core_feature_id, response_text, responded_at,
             row_number() OVER (PARTITION BY core_feature_id ORDER BY responded_at DESC, response_text) AS rn
      FROM g WHERE run_id = {{run}} AND core_feature_id IS NOT NULL AND outcome = 'updated')
SELECT f.core_feature_id, f.car_manufacturer, f.car_name, f.car_model, f.core_feature,
       CASE WHEN u.core_feature_id IS NOT NULL THEN u.response_text ELSE f.core_feature_news END
         AS core_feature_news,
       CASE WHEN u.core_feature_id IS NOT NULL THEN u.responded_at ELSE f.news_updated END AS news_updated
FROM features f LEFT JOIN (SELECT * FROM u WHERE rn = 1) u ON f.core_feature_id = u.core_feature_id
"""
APPLY_UPDATES_SQL = _APPLY_SQL.format(run=366)


def update_where(spark: SparkSession, root: str, key: int = 1, at: str = "2026-01-03 00:00:00") -> DataFrame:
    """A manual correction of one key: news becomes the old car name plus a marker."""
    features = read_table(spark, root, "features")
    return update_rows(features, F.col(KEY) == F.lit(key), {
        "core_feature_news": F.concat(F.col("car_name"), F.lit(": corrected")),
        "news_updated": utc_ts(at),
    })


UPDATE_WHERE_SQL = """
SELECT core_feature_id, car_manufacturer, car_name, car_model, core_feature,
       CASE WHEN core_feature_id = 1 THEN car_name || ': corrected' ELSE core_feature_news END AS core_feature_news,
       CASE WHEN core_feature_id = 1 THEN TIMESTAMPTZ '2026-01-03 00:00:00+00' ELSE news_updated END
         AS news_updated
FROM features
"""


def lookup_rows(spark: SparkSession, root: str, run_id: int = 366) -> DataFrame:
    """Full feature rows for the keys answered in a run (a semi-join on the key set)."""
    features = read_table(spark, root, "features")
    keys = read_table(spark, root, "raw_responses").where(F.col("run_id") == F.lit(run_id)).select(KEY)
    return reports.lookup_rows(features, keys)


LOOKUP_ROWS_SQL = """
SELECT * FROM features WHERE core_feature_id IN
  (SELECT core_feature_id FROM raw_responses WHERE run_id = 366 AND core_feature_id IS NOT NULL)
"""


def orphan_responses(spark: SparkSession, root: str) -> DataFrame:
    """Answers that cannot be applied: NULL key, or a key the table does not have."""
    raw = read_table(spark, root, "raw_responses")
    keys = read_table(spark, root, "features").select(KEY).where(F.col(KEY).isNotNull()).distinct()
    unknown = raw.where(F.col(KEY).isNotNull()).join(keys, KEY, "left_anti")
    orphans = raw.where(F.col(KEY).isNull()).unionByName(unknown)
    return orphans.groupBy(KEY, "run_id").agg(F.count(F.lit(1)).alias("answers")).withColumn(
        "reason", F.when(F.col(KEY).isNull(), "null_key").otherwise("unknown_key"))


ORPHAN_RESPONSES_SQL = """
SELECT core_feature_id, run_id, count(*) AS answers,
       CASE WHEN core_feature_id IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason
FROM raw_responses
WHERE core_feature_id IS NULL
   OR core_feature_id NOT IN (SELECT core_feature_id FROM features WHERE core_feature_id IS NOT NULL)
GROUP BY core_feature_id, run_id
"""


def repeated_answers(spark: SparkSession, root: str) -> DataFrame:
    """Accepted answers that only repeat the stored news of their key."""
    answers = _answers(spark, root).where(F.col(KEY).isNotNull() & (F.col("outcome") == "updated"))
    answers = answers.select(KEY, "run_id", "response_text").distinct()
    features = read_table(spark, root, "features").select(KEY, F.col("core_feature_news").alias("response_text"),
                                                        "news_updated")
    return (answers.join(features, [KEY, "response_text"])
                   .groupBy(KEY, "run_id", "response_text").agg(F.max("news_updated").alias("stored_at")))


REPEATED_ANSWERS_SQL = f"""WITH {_GATED_SQL}
SELECT g.core_feature_id, g.run_id, g.response_text, max(f.news_updated) AS stored_at
FROM g JOIN features f ON f.core_feature_id = g.core_feature_id AND f.core_feature_news = g.response_text
WHERE g.core_feature_id IS NOT NULL AND g.outcome = 'updated'
GROUP BY g.core_feature_id, g.run_id, g.response_text
"""


def outcome_summary_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Answers per run and gate outcome, with distinct keys and share of the run."""
    per = _answers(spark, root).groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct(KEY).alias("keys"))
    total = F.sum("answers").over(Window.partitionBy("run_id"))
    return per.select("run_id", "outcome", "answers", "keys", (F.col("answers") / total).alias("share"))


OUTCOME_SUMMARY_PER_RUN_SQL = f"""WITH {_GATED_SQL}
SELECT run_id, outcome, count(*) AS answers, count(DISTINCT core_feature_id) AS keys,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM g GROUP BY run_id, outcome
"""


def error_rate_by_maker(spark: SparkSession, root: str) -> DataFrame:
    """Failed calls per folded maker; answers whose key maps to no single maker are left out."""
    answers = _answers(spark, root).where(F.col(KEY).isNotNull())
    features = read_table(spark, root, "features").where(F.col(KEY).isNotNull()).select(KEY, "car_manufacturer")
    folded = with_folded(features, "car_manufacturer", "_maker")
    per_key = folded.groupBy(KEY).agg(
        F.count_distinct(F.coalesce(F.col("_maker"), F.lit("\u0000"))).alias("_n"),
        F.max("_maker").alias("maker"))
    makers = per_key.where(F.col("_n") == 1).select(KEY, "maker")
    failed = F.col("error").isNotNull() | F.coalesce(F.col("response_text").contains(gate.ERROR_MARKER),
                                                     F.lit(False))
    joined = answers.join(makers, KEY)
    return joined.groupBy("maker").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(failed, 1)).alias("failed"),
    ).withColumn("error_rate", F.col("failed") / F.col("answers"))


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Recorded answers with exact repeats dropped and NULL or unknown keys set aside,
    written once partitioned by run; the answers of a large run are spread over several tasks."""
    raw = read_table(spark, root, "raw_responses").distinct()
    keys = read_table(spark, root, "features").select(KEY).where(F.col(KEY).isNotNull()).distinct()
    known = raw.join(keys, KEY, "left_semi")
    aside = raw.where(F.col(KEY).isNull()).unionByName(raw.where(F.col(KEY).isNotNull()).join(keys, KEY, "left_anti"))
    materialize(spark, aside.withColumn("reason", F.when(F.col(KEY).isNull(), "null_key").otherwise("unknown_key")),
                "answers-set-aside")
    path = new_location(spark, "answers")
    range_for_partitioned_write(known, ["run_id", KEY]).write.partitionBy("run_id").parquet(path)
    return read_path(spark, path, RAW_RESPONSES)


INGEST_RESPONSES_SQL = """
SELECT DISTINCT * FROM raw_responses
WHERE core_feature_id IN (SELECT core_feature_id FROM features WHERE core_feature_id IS NOT NULL)
"""


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One request text per feature row with a key."""
    return enrich.render_prompts(read_table(spark, root, "features"))


def _prompt_sql() -> str:
    """The prompt template as a DuckDB expression, for the reference query."""
    pieces = []
    for literal, field in enrich._template_parts(enrich.PROMPT_TEMPLATE):
        if literal:
            pieces.append("'" + literal.replace("'", "''") + "'")
        if field == "news_updated":
            pieces.append("coalesce(strftime(news_updated, '%Y-%m-%d %H:%M:%S'), '')")
        elif field:
            pieces.append(f"coalesce({field}, '')")
    return "SELECT core_feature_id, " + " || ".join(pieces) + " AS prompt FROM features WHERE core_feature_id IS NOT NULL"


RENDER_PROMPTS_SQL = _prompt_sql()



def unanswered_keys(spark: SparkSession, root: str, run_id: int = 367) -> DataFrame:
    """Work-list keys with no answer at all in a run, so a retry pass calls only those."""
    work = reports.distinct_keys(read_table(spark, root, "features"))
    answered = read_table(spark, root, "raw_responses").where(F.col("run_id") == F.lit(run_id)).select(KEY)
    return work.join(answered.where(F.col(KEY).isNotNull()), KEY, "left_anti")


UNANSWERED_KEYS_SQL = """
SELECT DISTINCT core_feature_id FROM features
WHERE core_feature_id IS NOT NULL
  AND core_feature_id NOT IN (SELECT core_feature_id FROM raw_responses
                              WHERE run_id = 367 AND core_feature_id IS NOT NULL)
"""


def answer_delay_per_run(spark: SparkSession, root: str, late_after_s: int = 7200) -> DataFrame:
    """How long after its scheduled start each run's answers came: first and last
    answer, the largest delay, and how many answers came later than ``late_after_s``
    seconds, to watch the enrichment service's latency run by run."""
    answers = read_table(spark, root, "raw_responses")
    runs = (read_table(spark, root, "refresh_runs").groupBy("run_id")
            .agg(F.min("scheduled_at").alias("scheduled_at")))
    delay = (F.unix_micros("responded_at") - F.unix_micros("scheduled_at")) / F.lit(1_000_000)
    joined = answers.join(runs, "run_id").withColumn("_delay", F.floor(delay).cast("long"))
    return joined.groupBy("run_id", "scheduled_at").agg(
        F.count(F.lit(1)).alias("answers"),
        F.min("responded_at").alias("first_answer_at"),
        F.max("responded_at").alias("last_answer_at"),
        F.max("_delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("_delay") > F.lit(late_after_s), 1)).alias("late_answers"))


ANSWER_DELAY_PER_RUN_SQL = """
WITH r AS (SELECT run_id, min(scheduled_at) AS scheduled_at FROM refresh_runs GROUP BY run_id),
a AS (SELECT a.run_id, r.scheduled_at, a.responded_at,
             CAST(floor((epoch_us(a.responded_at) - epoch_us(r.scheduled_at)) / 1000000) AS BIGINT) AS d
      FROM raw_responses a JOIN r ON a.run_id = r.run_id)
SELECT run_id, scheduled_at, count(*) AS answers, min(responded_at) AS first_answer_at,
       max(responded_at) AS last_answer_at, max(d) AS max_delay_seconds,
       count(*) FILTER (WHERE d > 7200) AS late_answers
FROM a GROUP BY run_id, scheduled_at
"""
