"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD, documents, prose

from tidemark.llm import minhash
from tidemark.llm.components import components


def groups(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited(text, rng, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_all_pairs(spark, size):
    rng = random.Random(4)
    texts = [*ODD, *["the same few words here"] * 5, "a b", "A b"]
    for seed in range(8):  # chains and stars of copies with more and more edits
        text = prose(seed + 50, rng.choice([12, 60, 300]))
        texts += [text, text.upper()]
        for _ in range(12):
            texts.append(edited(rng.choice([text, texts[-1]]), rng, rng.randrange(1, 4)))
    sets = [shingles(t, size) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = groups(range(len(texts)), links)
    got = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts), size).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == dict(enumerate(map(len, sets)))
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_large_group_of_independent_edits_is_one(spark):
    rng = random.Random(12)
    text = " ".join(f"v{rng.randrange(10**6)}" for _ in range(100))
    texts = [text, *(edited(text, rng, 2) for _ in range(3000))]
    got = minhash.near_duplicates(documents(spark, texts), 4).groupBy("component_id").count().collect()
    assert [tuple(r) for r in got] == [(0, len(texts))]


def test_links_without_a_common_bucket_are_found(spark, monkeypatch):
    monkeypatch.setattr(minhash, "band_keys", lambda shingles: shingles[:1].view("int64"))
    rng = random.Random(13)
    texts = [prose(seed, 80) for seed in range(20)]
    texts += [edited(text, rng, 1) for text in texts]
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i % 20 for i in range(40)}


def test_texts_without_room_for_a_link_are_not_paired(spark):
    """500 texts of 100 shingles, each alone, share what follows their first 15; two more meet earlier."""
    late = [(1, i, i, 100, 15) for i in range(500)]
    early = [(1, 1000, 1000, 100, 11), (1, 1001, 1001, 100, 9)]
    met = spark.createDataFrame(late + early, "shingle long, component long, doc_id long, n long, at int")
    assert [tuple(r) for r in minhash._fitting(met, 80).collect()] == [(1000, 100, 1001, 100)]


def test_texts_are_shingled_in_small_slices(monkeypatch):
    seen, real = [], minhash.shingle_sets
    monkeypatch.setattr(minhash, "shingle_sets", lambda texts, size: seen.append(texts.nbytes) or real(texts, size))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(600)), "text": [prose(i, 10) + " x" * 5000 for i in range(600)]})
    assert sum(part.num_rows for part in minhash._signatures(4)([batch])) == 600
    assert sum(seen) > 6_000_000 and max(seen) < 1_100_000


def test_components(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    nodes = {n for pair in links if pair[0] != pair[1] for n in pair}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups(nodes, [x for x in links if x[0] != x[1]])


def test_sparse_signatures_agree_with_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(1 << 63, size=12, dtype=np.uint64)
    hits = [np.isin(minhash.band_keys(np.sort(pool[:10])), minhash.band_keys(np.sort(pool[i:i + 9]))).any() for i in range(2)]
    assert all(hits)


def test_repeated_rows_and_empty(spark):
    docs = documents(spark, ["a b c d e f", None])
    assert minhash.near_duplicates(docs.union(docs)).count() == 4
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
    kept = minhash.drop_near_duplicates(documents(spark, ["x y z", "x y z", None, ""]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3] and kept.columns == docs.columns
