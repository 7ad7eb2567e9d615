"""Packed pieces hold exactly the tokenizer's ids, each once, in nearly full sequences."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from rows import ODD, documents, prose
from tokenizers import Tokenizer

from tidemark.llm import packing
from tidemark.llm.tokens import WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TRICKY = ["it's we'll ''s don't--stop", "<|endoftext|> x<|startoftext|>", "ÉTÉ été É é ΣΑΣ İx ſs", "a b c\x85d",
          "1234 5.6, (seven) eight! nine?!", "tab\tend\x0b\x0c", "日本語 テスト", "̀x", "É. ß; ÿ:"]


def plain(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_equals_whole_texts():
    texts = [*ODD, *TRICKY, prose(3, 400)]
    tokenizer = WordTokenizer(open(FILE, encoding="utf-8").read())
    for _ in range(2):
        got = tokenizer.encode(pa.array(texts, pa.string()))
        assert [list(x) for x in got] == [plain(t) for t in texts]


def test_pieces_rebuild_documents(spark):
    texts = [*ODD, *TRICKY, *(prose(i, random.Random(i).randrange(900)) for i in range(60))]
    pieces = packing.pack(documents(spark, texts), length=256, group_bytes=60_000).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4")
        assert len(ids) == p.length
        docs[p.doc_id].append((p.start, list(ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert [x for _, part in sorted(docs[i]) for x in part] == [*plain(text), 2]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(p.length for p in pieces) > 0.95 * 256 * len(sequences)


def test_large_batches_are_tokenized_in_little_memory():
    text = prose(5, 2000)
    batch = pa.record_batch({"group": [0] * 600, "doc_id": range(600), "text": [text] * 600})
    run = packing._tokenize(open(FILE, encoding="utf-8").read(), 2)
    list(run([batch.slice(0, 1)]))
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in run([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 600
    assert most < 3 * batch.column("text").nbytes


def test_python_gets_texts_in_small_batches(spark):
    docs = documents(spark, [prose(6, 2000)] * 600)
    packing.pack(docs)
    sizes = docs.select("text").coalesce(1).mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(s.size for s in sizes) > 6 << 20
    assert max(s.size for s in sizes) < 3 << 20


def test_empty_and_repeated(spark):
    docs = documents(spark, ["same", "same"])
    assert packing.pack(docs.limit(0)).count() == 0
    assert packing.pack(docs.union(docs)).count() == 4


@given(st.lists(st.integers(1, 50), max_size=60))
def test_first_fit_decreasing(sizes):
    room, expected = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [50] * (at == len(room))
        room[at] -= sizes[i]
        expected[i] = at
    assert packing.first_fit_decreasing(sizes, 50) == [expected[i] for i in range(len(sizes))]
