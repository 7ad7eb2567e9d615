"""Small made-up documents that the operator tests share; all personal data is invented."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, spans string, block int, tokens string"


def documents(spark, texts, source=lambda i: f"src{i % 3}"):
    """A documents table over ``texts`` with extra columns whose names clash with results."""
    rows = [(i, t, "en", source(i), len(t or ""), "x", "y", 7, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and stone river cloud amber light walks slowly over green hills".split())
                    + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n))


#: NULL, empty, blank, one word, repeated, odd white space, no ASCII, very long.
ODD = [None, "", "  \n\t ", "word", "word", "a b c \x0b d\x1fe", "żółć 漢字 🙂 ß", "x" * 30_000,
       "say it again now please my friend today " * 300, "line\nline\n\nline \n", prose(1, 3000)]
