"""Language prediction: code lengths against plain context trees, and accuracy on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import ODD, documents

from tidemark.llm import languages

#: Made-up languages: each builds its words from syllables of its own and some common ones.
SYLLABLES = {"aa": "ka to mi ren sol the".split(), "bb": "kü tö mi schen lau the".split(), "cc": "що на ми ren тра по".split()}


def speech(language: str, seed: int, n: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n)).capitalize()


def plain_bits(training: list[str], text: str) -> float:
    """The same code length with one dictionary of followers per context."""
    after = defaultdict(Counter)
    for t in training:
        data = languages.START.encode() + t.lower().encode()
        for i in range(languages.ORDER, len(data)):
            for k in range(languages.ORDER + 1):
                after[data[i - k:i]][data[i]] += 1
    data, bits = languages.START.encode() + text.lower().encode(), 0.0
    for i in range(languages.ORDER, len(data)):
        for k in range(languages.ORDER, -1, -1):
            seen = after[data[i - k:i]]
            if data[i] in seen:
                bits -= math.log2((2 * seen[data[i]] - 1) / (2 * seen.total()))
                break
            if seen:
                bits -= math.log2(len(seen) / (2 * seen.total()))
        else:
            bits += 8
    return bits


def test_code_lengths_match_plain_trees(spark, monkeypatch):
    training = {name: [speech(name, i, 60) for i in range(6)] for name in SYLLABLES}
    rows = [(t, name) for name, texts in training.items() for t in texts]
    model = languages.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["", "mi", "ÀÉ %% 漢字", speech("aa", 99, 30), speech("cc", 98, 50), *(speech("bb", i, 3) for i in range(20))]
    for window in (languages.WINDOW, 50):  # texts may cross the borders of windows
        monkeypatch.setattr(languages, "WINDOW", window)
        got = model.code_lengths(pa.array(texts))
        for text, bits in zip(texts, got, strict=True):
            assert list(bits) == pytest.approx([plain_bits(training[name], text) for name in model.languages], rel=1e-4)


def test_unseen_texts_get_their_language(spark):
    rows = [(i, speech(name, i, random.Random(i).choice([3, 8, 200])), name) for i in range(120) for name in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs.where("doc_id % 4 <> 2"), sample_bytes=5_000)
    found = languages.predict(docs, model).withColumn("held_out", F.col("doc_id") % 4 == 2).collect()
    truth = Counter((i, name) for i, _, name in rows)
    unseen = [r for r in found if r.held_out]
    assert sum((r.doc_id, r.lang_pred) in truth for r in unseen) / len(unseen) > 0.95
    assert len(found) == len(rows) and all(0 < r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = documents(spark, [*ODD, "12 + 3 = ?", *ODD])
    model = languages.fit(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict(docs.union(docs), model).collect()}
    assert {i for i, (lang, _) in got.items() if lang == "und"} == {0, 1, 2, 11, 12, 13, 14}
    assert {v for v in got.values()} == {("en", 1.0), ("und", 0.0)}
    assert languages.predict(docs, model).count() == len(got)
    assert languages.fit(docs.limit(0)) is None and languages.fit(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in languages.predict(docs, None).collect()} == {"und"}
    assert languages.predict(docs.limit(0), model).count() == 0
