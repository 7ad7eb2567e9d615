"""The answer gate, the answer choice, updates and the enrichment call, on answers built
here. All answer texts and error messages below are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.functions import gate
from tidemark.operators import enrich
from tidemark.sources.schemas import FEATURES, RAW_RESPONSES

AT = datetime(2026, 1, 1, 3)


def text(t):
    return [{"type": "text", "text": t}]


GATE_CASES = [
    (1, text("Ships in May"), None, "updated", "Ships in May"),
    (2, text("Checked. No new updates found."), None, "no_update", "Checked. No new updates found."),
    (3, text("no new updates found"), None, "updated", "no new updates found"),
    (4, text("Fixes Error: 42"), None, "error", "Fixes Error: 42"),
    (5, None, "timeout after 300 s", "error", None),
    (6, text(""), None, "empty", ""),
    (7, [{"type": "server_tool_use", "text": None}], None, "empty", None),
    (8, [{"type": "tool", "text": None}, {"type": "text", "text": "A"}, {"type": "text", "text": "B"}], None,
     "updated", "A"),
    (9, text("   "), None, "updated", "   "),
    (10, [], None, "empty", None),
    (11, text("It's a \\ back\nslash"), None, "updated", "It's a \\ back\nslash"),
    (12, text("error: lower case marker"), None, "updated", "error: lower case marker"),
    (13, None, "", "error", None),
]


def answers(spark, cases, run=366):
    return spark.createDataFrame([(k, run, c, e, AT) for k, c, e, *_ in cases], RAW_RESPONSES)


def test_gate_outcomes(spark):
    got = {r.core_feature_id: (r.outcome, r.response_text)
           for r in enrich.with_text_and_outcome(answers(spark, GATE_CASES)).collect()}
    assert got == {k: (o, t) for k, _, _, o, t in GATE_CASES}


def test_skip_unchanged_turns_repeats_into_no_update(spark):
    df = spark.createDataFrame([(1, "same"), (2, "new")], "k long, t string")
    out = df.select("k", gate.outcome(F.lit(None).cast("string"), "t", stored=F.lit("same")).alias("o"))
    assert {r.k: r.o for r in out.collect()} == {1: "no_update", 2: "updated"}


def test_choice_prefers_latest_then_outcome_then_smallest_text(spark):
    later = datetime(2026, 1, 1, 4)
    rows = [
        (1, 366, text("old"), None, AT),
        (1, 366, None, "late failure", later),       # latest wins even when it failed
        (2, 366, text("No new updates found"), None, AT),
        (2, 366, text("b"), None, AT),                # same time: updated beats no_update
        (2, 366, text("a"), None, AT),                # then the smallest text
        (3, 366, text("x"), None, AT),
        (3, 366, text("x"), None, AT),                # exact repeat
    ]
    gated = enrich.with_text_and_outcome(spark.createDataFrame(rows, RAW_RESPONSES))
    chosen = {r.core_feature_id: (r.outcome, r.response_text) for r in
              enrich.choose_answers(gated, ["core_feature_id", "run_id"]).collect()}
    assert chosen == {1: ("error", None), 2: ("updated", "a"), 3: ("updated", "x")}


def test_render_prompts_writes_values_exactly_and_nulls_as_empty(spark):
    table = spark.createDataFrame([
        (1, "M\u00a0x", "M C", "C", "f \"q\" \\", None, datetime(2025, 1, 2, 3, 4, 5)),
        (None, "M", "M C", "C", "f", "n", None),
    ], FEATURES)
    rows = enrich.render_prompts(table).collect()
    assert len(rows) == 1
    prompt = rows[0].prompt
    assert "f \"q\" \\" in prompt and "M\u00a0x" in prompt and "2025-01-02 03:04:05" in prompt
    assert "None" not in prompt and "null" not in prompt
    assert "No new updates found." in prompt


def test_enrich_rows_calls_once_per_key_and_keeps_failures_as_data(spark):
    prompts = spark.createDataFrame([(k, f"p{k}") for k in range(1, 41)], "core_feature_id long, prompt string")

    def provider():
        def call(row, timeout_s, options):
            if row["core_feature_id"] % 10 == 0:
                raise TimeoutError("made-up timeout")
            return [{"type": "tool", "text": None}, {"type": "text", "text": "news for " + row["prompt"]}]
        return call

    out = enrich.enrich_rows(prompts, provider, AT, run_id=366, concurrency=4).collect()
    assert sorted(r.core_feature_id for r in out) == list(range(1, 41))
    failed = {r.core_feature_id for r in out if r.error is not None}
    assert failed == {10, 20, 30, 40}
    ok = {r.core_feature_id: r.content[1]["text"] for r in out if r.error is None}
    assert ok[7] == "news for p7"


def test_a_large_run_is_loaded_by_several_tasks(spark):
    """Made-up answers of one run: no task may have to hold them all."""
    import tempfile

    from tidemark.plans.answer_jobs import ingest_responses
    from tidemark.sources.schemas import FEATURES, RAW_RESPONSES
    from tidemark.sources.tables import conform

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    answers = spark.range(2000).selectExpr("id core_feature_id", "7L run_id", "array(struct('text' type, 'made up' text)) content",
                                           "string(null) error", "timestamp '2026-01-05 02:00:00' responded_at")
    conform(answers, RAW_RESPONSES).write.parquet(f"{root}/raw_responses.parquet")
    keys = answers.select("core_feature_id")
    spark.createDataFrame([], FEATURES).unionByName(keys, allowMissingColumns=True).write.parquet(f"{root}/features.parquet")
    loaded = ingest_responses(spark, root)
    assert loaded.count() == 2000
    assert len(loaded.inputFiles()) > 1
