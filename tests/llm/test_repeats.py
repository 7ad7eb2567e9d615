"""Suffix arrays and passage removal against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from rows import ODD, documents, prose

from tidemark.llm import repeats
from tidemark.llm.suffixes import common_prefixes, suffix_array


@given(st.lists(st.integers(1, 4), max_size=80))
def test_suffix_array(values):
    text = np.array([*values, 0], np.int16)
    expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
    order = suffix_array(text)
    assert order.tolist() == expected
    before, common = common_prefixes(text, order)
    for a, b in zip(expected, expected[1:]):
        n = next(k for k in range(len(text)) if text[a + k] != text[b + k])
        assert (before[b], common[b]) == (a, n)


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    for r in raw:
        gone = np.zeros(len(r) + 1, int)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = 1
        yield len(r), int(gone.sum()), int((np.diff(np.append(0, gone)) > 0).sum()), bytes(b for b, g in zip(r, gone) if not g)


@pytest.mark.parametrize("length", [60, 200])
def test_removal_matches_brute_force(spark, length):
    rng = random.Random(6)
    shared = [prose(900 + i, 45) + "żółć" for i in range(5)]
    texts = [*ODD, "z" * 500, "ab" * 300]
    for i in range(60):
        parts = [prose(i, rng.randrange(30))]
        for _ in range(rng.randrange(4)):  # passages cut at both ends, some with one character changed
            p = rng.choice(shared)
            p = p[rng.randrange(30):len(p) - rng.randrange(30)]
            at = rng.randrange(len(p))
            parts += [p if rng.random() < 0.6 else p[:at] + "#" + p[at + 1:], prose(rng.randrange(10**6), rng.randrange(12))]
        texts.append(" ".join(parts))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, texts), length).collect()}
    for i, row in enumerate(expected(texts, length)):
        assert got[i] == row, i


def test_repeated_rows_and_empty(spark):
    docs = documents(spark, [prose(1, 100), None])
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs.union(docs)).collect()) == [0, 0, *[len(prose(1, 100))] * 2]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
