"""Text scores: a proper distribution, plain word counts, and better than them on unseen texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, documents, prose

from tidemark.llm import scoring


def test_chances_sum_to_one():
    rng = np.random.default_rng(1)
    text = b"".join(rng.choice([b"ab", b"ba", b"c", b"abc "], 300))
    seen = Counter(int.from_bytes(text[i:i + 5]) for i in range(len(text) - 4))
    for context in (b"abab", b"zzba", b"c ab", b"zzzz"):
        wanted = [int.from_bytes(context + bytes([s])) for s in range(256)]
        runs = np.array(sorted({*wanted, *seen}))
        got = dict(zip(runs, scoring.log_chances(runs, np.array([seen[r] for r in runs.tolist()])), strict=True))
        assert sum(10 ** got[r] for r in wanted) == pytest.approx(1)


def test_word_counts_and_held_out_texts(spark):
    texts = [*ODD, *(prose(i, 80) for i in range(120))]
    got = {r.doc_id: r for r in scoring.score(documents(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    count = Counter(w for i, ws in enumerate(tokens) if i % 4 != 1 for w in ws)
    smooth = count.total() + len(count) + 1
    for i, ws in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), count.total())
        assert got[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / smooth) for w in ws))
        assert got[i].held_out == (i % 4 == 1) and got[i].score < 0


def test_real_texts_beat_scrambled_ones(spark):
    rng = random.Random(8)
    scramble = lambda text: "".join(rng.sample(text, len(text)))
    texts = [prose(i, 200) for i in range(60)]
    scores = {r.doc_id: r.score for r in scoring.score(
        documents(spark, texts + [scramble(t) for t in texts[:20]]), F.col("doc_id").between(20, 59)).collect()}
    assert all(scores[i] > 0.5 * scores[60 + i] for i in range(20))


def test_blocks_do_not_change_scores(spark):
    docs = documents(spark, [prose(i, 50) for i in range(30)])
    score = lambda block: {r.doc_id: (r.score, r.base_score) for r in scoring.score(docs, F.lit(True), block).collect()}
    one, many = score(F.lit(0)), score(F.col("doc_id"))
    assert all(one[k] == pytest.approx(many[k]) for k in one)


def test_no_training_texts_and_empty(spark):
    docs = documents(spark, ["a b", None])
    assert {r.n_known for r in scoring.score(docs, F.lit(None).cast("boolean")).collect()} == {0}
    assert scoring.score(docs.limit(0), F.lit(True)).count() == 0


def test_counting_takes_little_memory_at_a_time():
    """Made-up texts of 12 MB in one block."""
    import tracemalloc

    import pyarrow as pa

    texts = [" ".join(f"word{(i * j) % 997}" for j in range(150)) for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "train": [True] * len(texts), "block": [0] * len(texts)})
    tracemalloc.start()
    try:
        (found,) = scoring._count([batch])
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
    assert sum(n for n, word in zip(found["n"].to_pylist(), found["word"].to_pylist()) if word) == 151 * len(texts)
