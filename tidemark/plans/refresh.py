"""The daily refresh cycle and its catch-up and replay variants.

One cycle takes the run's answers and:

1. chooses one answer per key and gates it, and writes the run status;
2. applies the accepted answers to the feature table and writes the new table version
   (the previous version stays readable);
3. writes the rows it updated, before and after, as one new feed version; rows of keys
   that several different rows hold have no single image and go to ``rejected`` instead;
4. applies every feed version that the history lacks, the new one last, and writes the
   new history.

Every step writes to its own folder under the cycle's work folder and is skipped when
that folder is already complete, so a restart after a failure resumes at the failed
step, recomputes nothing that was written, and - because answers are recorded inputs -
makes no new calls.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import enrich, ledger, scd2
from tidemark.plans.answer_jobs import CHOSEN_SQL
from tidemark.plans.feed_jobs import run_versions
from tidemark.plans.history_jobs import SCD2_FULL_REBUILD_SQL
from tidemark.operators.feed import capture_changes, max_version, unique_rows
from tidemark.operators.updates import apply_updates
from tidemark.session import is_complete, new_location, write_step
from tidemark.sources.schemas import CHANGE_FEED, FEATURE_COLUMNS, FEATURES, HISTORY, HISTORY_COLUMNS, KEY
from tidemark.sources.tables import read_table, replace_version

NEWS_ASSIGNMENTS = {"core_feature_news": "response_text", "news_updated": "responded_at"}


class CycleResult(NamedTuple):
    table: DataFrame
    changes: DataFrame
    history: DataFrame
    status: DataFrame


def refresh_cycle(spark: SparkSession, features: DataFrame, answers: DataFrame, history: DataFrame,
                  version: int, work_dir: str, feed_dir: str, feed: DataFrame | None = None) -> CycleResult:
    """Run one cycle for one run's answers; ``version`` is the new feed version and ``feed``
    holds the versions before it, some of which the history may not have seen yet."""
    gated = enrich.with_text_and_outcome(answers.where(F.col(KEY).isNotNull()))
    chosen = write_step(spark, f"{work_dir}/chosen", lambda: enrich.choose_answers(gated, [KEY]))
    status = write_step(spark, f"{work_dir}/status", lambda: enrich.run_status(chosen))
    updates = chosen.where(F.col("outcome") == "updated")
    table = write_step(spark, f"{work_dir}/table", lambda: apply_updates(features, updates, NEWS_ASSIGNMENTS),
                       schema=FEATURES)
    committed = F.lit(chosen.agg(F.max("responded_at")).first()[0]).cast("timestamp")
    single, several = unique_rows(features.select(*FEATURE_COLUMNS).join(updates.select(KEY), KEY, "left_semi")
                                          .select(*FEATURE_COLUMNS))
    write_step(spark, f"{work_dir}/rejected", lambda: several)
    changes = write_step(spark, f"{work_dir}/changes", lambda: capture_changes(
        single, apply_updates(single, updates, NEWS_ASSIGNMENTS), version, committed).changes)
    if not is_complete(spark, f"{feed_dir}/_commit_version={version}"):
        replace_version(changes, feed_dir, version)
    columns = CHANGE_FEED.fieldNames()
    pending = changes.withColumn("arrived_at", F.col("_commit_timestamp")).select(*columns)
    if feed is not None:
        pending = feed.select(*columns).unionByName(pending)

    def advance() -> DataFrame:
        if history.isEmpty():
            return scd2.initial_load(table, version).history
        return scd2.apply_changes(history, pending)

    new_history = write_step(spark, f"{work_dir}/history", advance, schema=HISTORY)
    return CycleResult(table, changes, new_history, status)


def refresh_with_provider(spark: SparkSession, features: DataFrame, history: DataFrame, provider,
                          run_id: int, version: int, as_of, work_dir: str, feed_dir: str,
                          concurrency: int = 10, options: dict | None = None, attempts: int = 1,
                          feed: DataFrame | None = None) -> CycleResult:
    """One full cycle that calls ``provider`` for every key instead of reading recorded
    answers. Each answer is stored as it arrives, so a restart with the same ``work_dir``
    calls only for keys without one; the rest is ``refresh_cycle``. The status also tells
    how often each key was called."""
    prompts = enrich.render_prompts(features).groupBy(KEY).agg(F.min("prompt").alias("prompt"))
    calls = ledger.ask(prompts, provider, f"{work_dir}/ledger", run_id, as_of, attempts, concurrency, options=options)
    answers = ledger.last_answers(calls)
    result = refresh_cycle(spark, features, answers.drop("calls"), history, version, work_dir, feed_dir, feed)
    status = write_step(spark, f"{work_dir}/call-status", lambda: result.status.join(answers.select(KEY, "calls"), KEY))
    return result._replace(status=status)


def refresh_from_service(spark: SparkSession, root: str, provider, as_of, run_id: int = 368, work: str | None = None) -> DataFrame:
    """One full daily cycle with live calls, one per key; returns the new history.

    Repeating the job with the same ``work`` folder continues a cycle that broke off.
    """
    feed = read_table(spark, root, "change_feed")
    work = work or new_location(spark, f"refresh-service-{run_id}")
    return refresh_with_provider(
        spark, read_table(spark, root, "features"), read_table(spark, root, "feature_history"), provider, run_id,
        (max_version(feed) or 0) + 1, as_of, f"{work}/run={run_id}", f"{work}/feed", feed=feed).history


def enrich_work_list(spark: SparkSession, root: str, provider, as_of, run_id: int = 368, work: str | None = None) -> DataFrame:
    """One call per key of the feature table; returns the table with the accepted answers applied."""
    features = read_table(spark, root, "features")
    prompts = enrich.render_prompts(features).groupBy(KEY).agg(F.min("prompt").alias("prompt"))
    calls = ledger.ask(prompts, provider, f"{work or new_location(spark, 'work-list')}/ledger", run_id, as_of)
    answers = enrich.with_text_and_outcome(ledger.last_answers(calls))
    return apply_updates(features, answers.where("outcome = 'updated'"), NEWS_ASSIGNMENTS)


def resume_run(spark: SparkSession, root: str, provider, as_of, run_id: int = 367, attempts: int = 3,
               work: str | None = None) -> DataFrame:
    """Finish a run that broke off: keep its recorded answers, call for the rest, apply all.

    One row per key of the feature table: the ``calls`` made for it now (none if its recorded
    answer was kept), the ``outcome`` and the ``response_text``. A key is called until a call
    succeeds, ``attempts`` times at most. The updated feature table and the keys that still
    fail are written to ``work``; repeating the job with the same folder makes no call twice.
    """
    work = work or new_location(spark, f"resume-run-{run_id}")
    features = read_table(spark, root, "features")
    keys = features.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    recorded = read_table(spark, root, "raw_responses").where(F.col("run_id") == run_id).join(keys, KEY, "left_semi")
    kept = write_step(spark, f"{work}/kept", lambda: enrich.choose_answers(
        enrich.with_text_and_outcome(recorded), [KEY]).where("outcome <> 'error'").withColumn("calls", F.lit(0).cast("long")))
    prompts = enrich.render_prompts(features).join(kept, KEY, "left_anti").groupBy(KEY).agg(F.min("prompt").alias("prompt"))
    answers = ledger.last_answers(ledger.ask(prompts, provider, f"{work}/ledger", run_id, as_of, attempts))
    called = enrich.with_text_and_outcome(answers).select(*kept.columns)
    result = write_step(spark, f"{work}/answers", lambda: kept.unionByName(called))
    write_step(spark, f"{work}/table", lambda: apply_updates(features, result.where("outcome = 'updated'"), NEWS_ASSIGNMENTS))
    write_step(spark, f"{work}/still-failing", lambda: result.where("outcome = 'error'").select(KEY, "calls", "error"))
    return result.select(KEY, "calls", "outcome", "response_text")


def refresh_run(spark: SparkSession, root: str, run_id: int = 366, work: str | None = None) -> DataFrame:
    """One full daily cycle from a run's recorded answers; returns the new feature table.

    Repeated with the same ``work`` folder, it goes on after the last step that was written.
    """
    features = read_table(spark, root, "features")
    answers = read_table(spark, root, "raw_responses").where(F.col("run_id") == F.lit(run_id))
    history = read_table(spark, root, "feature_history")
    feed = read_table(spark, root, "change_feed")
    version = (max_version(feed) or 0) + 1
    work = work or new_location(spark, f"refresh-run-{run_id}")
    result = refresh_cycle(spark, features, answers, history, version, f"{work}/run={run_id}", f"{work}/feed", feed)
    return result.table


def refresh_backlog_cycles(spark: SparkSession, root: str, run_ids: list[int], work: str) -> DataFrame:
    """Apply pending runs in order, each as its own feed version, from ``work`` (reuse the
    same folder to resume: finished runs are read back, the first unfinished one reruns)."""
    features = read_table(spark, root, "features")
    history = read_table(spark, root, "feature_history")
    feed = read_table(spark, root, "change_feed")
    raw = read_table(spark, root, "raw_responses")
    version = max_version(feed) or 0
    for run_id in run_ids:
        version += 1
        answers = raw.where(F.col("run_id") == F.lit(run_id))
        result = refresh_cycle(spark, features, answers, history, version, f"{work}/run={run_id}", f"{work}/feed", feed)
        features, history = result.table, result.history
        feed = feed.unionByName(result.changes.withColumn("arrived_at", F.col("_commit_timestamp")).select(*feed.columns))
    return features


def refresh_backlog(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Catch up on runs 366 and 367 in order, after those finished in ``work``; returns the final feature table."""
    return refresh_backlog_cycles(spark, root, [366, 367], work or new_location(spark, "refresh-backlog"))


def replay_history(feed: DataFrame, runs: DataFrame, leftover_step: int = 2**62) -> DataFrame:
    """The history the scheduled job builds by applying the feed one run at a time.

    Each version belongs to the first run whose attempt range holds it; versions in no
    range form a final step. Runs commit increasing versions, so applying them in run
    order is applying them in version order, and a late version of the final step is
    placed in version order too (the rows it ends are corrected, as in the streaming
    upkeep). The result is therefore one chaining and numbering by version, computed in
    one plan; ``applied_run`` records the step that added each row.
    """
    images = scd2.pending_images(feed, None)
    version_run = run_versions(images, runs).groupBy("_commit_version").agg(F.min("run_id").alias("applied_run"))
    step_of = (images.select("_commit_version").distinct()
                     .join(version_run, "_commit_version", "left")
                     .select("_commit_version",
                             F.coalesce("applied_run", F.lit(leftover_step).cast("long")).alias("applied_run")))
    rows = scd2.new_history_rows(images, 0)
    return rows.join(step_of, "_commit_version", "left").select(*HISTORY_COLUMNS, "applied_run")


def replay_run_by_run(spark: SparkSession, feed: DataFrame, runs: DataFrame, work_dir: str) -> DataFrame:
    """Apply the feed one run at a time exactly as the scheduled job does: each run's
    versions go through one incremental step and the history is written after every
    run to ``<work_dir>/after_run=<id>``; rerunning with the same folder resumes after
    the last run written. Versions in no run's range form a final step.

    This is one job per run, meant for replays that need each run's state; the
    incremental cursor skips any version at or below one already applied.
    """
    version_run = run_versions(feed, runs).groupBy("_commit_version").agg(F.min("run_id").alias("_run"))
    # One row per run (its version range, NULL without versions): a list that drives the steps.
    ranged = runs.where("first_version <= last_version").select(F.col("run_id").alias("_run")).distinct()
    spans = ranged.join(version_run, "_run", "left").groupBy("_run").agg(
        F.min("_commit_version"), F.max("_commit_version")).orderBy("_run")
    history = scd2.empty_history(spark)
    cols = CHANGE_FEED.fieldNames()
    for run, lo, hi in [tuple(r) for r in spans.collect()]:
        # The literal range reaches the scan (pruning a version-partitioned feed); the
        # semi-join keeps exactly the versions this run owns.
        rows = (feed.where(F.col("_commit_version").between(F.lit(lo), F.lit(hi)))
                    .join(version_run.where(F.col("_run") == F.lit(run)), "_commit_version", "left_semi")
                    .select(*cols))
        history = write_step(spark, f"{work_dir}/after_run={run}",
                             lambda h=history, r=rows: scd2.apply_changes(h, r), schema=HISTORY)
    rest = feed.join(version_run, "_commit_version", "left_anti").select(*cols)
    history = write_step(spark, f"{work_dir}/after_run={2**62}",
                         lambda h=history, r=rest: scd2.apply_changes(h, r), schema=HISTORY)
    return history


def replay_feed_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed run by run from an empty history; the history is written once,
    partitioned by the run that added each row, so each run's additions are their own
    partition and the state after any run can be read back."""
    feed = read_table(spark, root, "change_feed")
    runs = read_table(spark, root, "refresh_runs")
    path = new_location(spark, "history-replay")
    history = write_step(spark, path, lambda: replay_history(feed, runs), partition_by=["applied_run"])
    return history.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY.fields])



def _refresh_sql(runs: list[int]) -> str:
    joins, news, times = [], "f.core_feature_news", "f.news_updated"
    for i, run in enumerate(runs):
        a = f"u{i}"
        joins.append(f"LEFT JOIN (SELECT * FROM c WHERE rn = 1 AND run_id = {run} AND outcome = 'updated') {a}"
                     f" ON f.core_feature_id = {a}.core_feature_id")
        news = f"CASE WHEN {a}.core_feature_id IS NOT NULL THEN {a}.response_text ELSE {news} END"
        times = f"CASE WHEN {a}.core_feature_id IS NOT NULL THEN {a}.responded_at ELSE {times} END"
    return (f"WITH {CHOSEN_SQL}\nSELECT f.core_feature_id, f.car_manufacturer, f.car_name, f.car_model, "
            f"f.core_feature, {news} AS core_feature_news, {times} AS news_updated\nFROM features f\n"
            + "\n".join(joins))


REFRESH_RUN_SQL = _refresh_sql([366])
REFRESH_BACKLOG_SQL = _refresh_sql([366, 367])
# Replaying run by run must give exactly the one-shot rebuild.
REPLAY_FEED_BY_RUN_SQL = SCD2_FULL_REBUILD_SQL
