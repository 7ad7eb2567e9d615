"""The corpus pipeline on made-up documents: each stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from rows import ODD

CLEAN = "The river of light walks over the green hills and it is at home in the stone number {}. " * 2


def test_stages(spark, tmp_path):
    texts = [*ODD, CLEAN.format(1, 2), CLEAN.format(1, 2), " ".join(f"the word {i} is here" for i in range(30)) + " mail to a.b@example.org now"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert len(ODD) + 1 not in left and left[len(texts) - 1].endswith("mail to [EMAIL] now")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left)
