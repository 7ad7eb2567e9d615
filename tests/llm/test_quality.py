"""Quality measures against a plain count of the same things."""

from __future__ import annotations

import re
from collections import Counter

from rows import ODD, documents, prose

from tidemark.llm import quality


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match(spark):
    base = prose(5, 60)
    texts = [*ODD, base + " and then " + base, base, "#a $b |c " * 9, "a b c d e f g h", "a " * 17]
    got = {r.doc_id: r for r in quality.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text and text[:60]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_verdicts(spark):
    clean = "The river of light walks over the green hills, and it is at home in the stone. " \
            "A cloud from the north was here for one day."
    texts = [clean, clean.replace(" ", "## "), clean.upper().replace(" ", "!! ")]
    got = {r.doc_id: r.kept for r in quality.judge(documents(spark, texts)).collect()}
    assert got == {0: True, 1: False, 2: False}


def test_one_scan_without_python(spark, capsys):
    quality.judge(documents(spark, ["a"])).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_empty(spark):
    assert quality.judge(documents(spark, [])).count() == 0
