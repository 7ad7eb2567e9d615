"""Enrichment: prompts per row, bounded-concurrency calls to a caller-supplied provider,
and the gate over the answers.

The provider is the only per-row Python in the library. It runs inside
``mapInPandas``: each partition opens one client and a small thread pool, so the number
of calls in flight is at most ``partitions x threads_per_partition`` and the caller
bounds it with ``concurrency``. A failed call becomes data (an ``error`` value) and
never stops other keys. Because a Spark action re-runs ``mapInPandas`` (and task
retries can repeat calls), callers must materialise the answers once before reuse.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import gate
from tidemark.functions.timeutil import utc_text
from tidemark.sources.schemas import KEY, RAW_RESPONSES

# Request text sent for each feature row. Placeholders are filled with the stored
# values; a NULL value becomes empty text. The reply format - one or two sentences of
# new information, or exactly the no-update phrase - is what the answer gate relies on.
PROMPT_TEMPLATE = (
    "You track driver-assistance and self-driving features of cars.\n"
    "Feature: {core_feature}\n"
    "Car: {car_name} (model {car_model}, made by {car_manufacturer})\n"
    "Our note, last written {news_updated} UTC: {core_feature_news}\n"
    "Search for news about this feature on this car that is newer than our note. "
    "If you find any, summarise the new information in one or two sentences. "
    "If there is nothing new, reply exactly: No new updates found."
)

def _template_parts(template: str) -> list[tuple[str, str | None]]:
    """Split a ``{field}`` template into (literal, field) pieces."""
    parts: list[tuple[str, str | None]] = []
    rest = template
    while "{" in rest:
        before, _, after = rest.partition("{")
        field, _, rest = after.partition("}")
        parts.append((before, field))
    parts.append((rest, None))
    return parts


def render_prompts(df: DataFrame, template: str = PROMPT_TEMPLATE, key: str = KEY) -> DataFrame:
    """One prompt per row with a non-NULL key, built with built-in ``concat`` so it stays
    in the JVM; values appear exactly as stored and NULL as empty text."""
    pieces: list[Column] = []
    for literal, field in _template_parts(template):
        if literal:
            pieces.append(F.lit(literal))
        if field is not None:
            value = utc_text(field) if field == "news_updated" else F.col(field).cast("string")
            pieces.append(F.coalesce(value, F.lit("")))
    return df.where(F.col(key).isNotNull()).select(key, F.concat(*pieces).alias("prompt"))


def with_text_and_outcome(answers: DataFrame, skip_unchanged_against: Column | None = None) -> DataFrame:
    """Add ``response_text`` (first non-NULL block text) and the gate ``outcome``."""
    text = gate.first_text("content")
    out = answers.withColumn("response_text", text)
    return out.withColumn("outcome", gate.outcome("error", "response_text", stored=skip_unchanged_against))


def extract_text(raw: DataFrame) -> DataFrame:
    """Each answer's text: the first block whose text is not NULL (NULL if none)."""
    return raw.select(KEY, "run_id", gate.first_text("content").alias("response_text"), "error", "responded_at")


def classify_responses(raw: DataFrame, skip_unchanged_against: Column | None = None) -> DataFrame:
    """The gate outcome of every answer; with ``skip_unchanged_against`` (the stored news,
    joined by the caller) an answer repeating it is ``no_update``."""
    gated = with_text_and_outcome(raw, skip_unchanged_against)
    return gated.select(KEY, "run_id", "responded_at", "response_text", "outcome")


def choose_answers(answers: DataFrame, by: list[str]) -> DataFrame:
    """One answer per group: latest ``responded_at``, then outcome order (updated,
    no_update, empty, error), then the smallest text with NULL last.

    A ``min(struct)`` aggregate, so it combines map-side and a key answered many times
    is reduced before the shuffle. Input must carry ``response_text`` and ``outcome``.
    """
    pick = F.min(F.struct(
        (-F.unix_micros("responded_at")).alias("_t"),
        gate.outcome_rank("outcome").alias("_r"),
        F.col("response_text").isNull().alias("_tn"),
        F.col("response_text"),
        F.col("error"),
        F.col("responded_at"),
        F.col("outcome"),
    ))
    chosen = answers.groupBy(*by).agg(pick.alias("_c"))
    return chosen.select(*by, *[F.col(f"_c.{c}").alias(c) for c in
                                ["response_text", "error", "responded_at", "outcome"]])


def run_status(chosen: DataFrame, key: str = KEY) -> DataFrame:
    """Per answered key: processed (always true), updated (outcome is updated), timestamp."""
    return chosen.select(key, F.lit(True).alias("processed"), (F.col("outcome") == "updated").alias("updated"),
                         F.col("responded_at").alias("timestamp"), "outcome")


def failed_calls(answers: DataFrame) -> DataFrame:
    """Answers whose call failed (an error value is set, empty string included)."""
    return answers.where(F.col("error").isNotNull()).select(KEY, "run_id", "error", "responded_at")


Provider = Callable[[], Callable[[dict, float, dict], list]]

# Request limits passed to the provider unless the caller overrides them: at most 1,024
# output tokens and at most 5 web searches per call.
DEFAULT_OPTIONS = {"max_tokens": 1024, "max_searches": 5}


def enrich_rows(prompts: DataFrame, provider: Provider, as_of: datetime, run_id: int,
                concurrency: int = 10, threads_per_partition: int = 2, timeout_s: float = 300.0,
                options: dict | None = None, key: str = KEY) -> DataFrame:
    """Call ``provider`` once per prompt row with at most ``concurrency`` calls in flight.

    ``provider()`` is a picklable factory run once per partition; it returns
    ``call(request_row, timeout_s, options) -> list of {"type", "text"}`` blocks and
    must enforce the timeout itself. The output has the ``raw_responses`` schema with
    ``responded_at = as_of``.
    """
    threads = max(1, min(threads_per_partition, concurrency))
    partitions = max(1, concurrency // threads)
    opts = {**DEFAULT_OPTIONS, **(options or {})}
    schema = RAW_RESPONSES

    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = provider()

        def one(row: dict) -> tuple[list | None, str | None]:
            try:
                blocks = call(row, timeout_s, opts)
                return [{"type": b.get("type"), "text": b.get("text")} for b in blocks], None
            except Exception as exc:  # a failed call is data, not a job failure
                return None, f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                results = list(pool.map(one, rows))
                yield pd.DataFrame({
                    "core_feature_id": pdf[key].astype("int64"),
                    "run_id": run_id,
                    "content": [r[0] for r in results],
                    "error": [r[1] for r in results],
                    "responded_at": pd.Timestamp(as_of),
                })

    spread = prompts.repartition(partitions, key)
    return spread.mapInPandas(call_partition, schema=schema)
