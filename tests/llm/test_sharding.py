"""Shards hold every row once, in near-equal numbers, in an order that looks random."""

from __future__ import annotations

from collections import Counter

import pytest
from rows import ODD, documents

from tidemark.llm import sharding


@pytest.mark.parametrize("bucket_bytes", [200, 1 << 24])
def test_rows_and_slots(spark, bucket_bytes):
    texts = [*ODD, *["same text"] * 200]
    got = sharding.shuffle_into_shards(documents(spark, texts), 7, bucket_bytes=bucket_bytes).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(i, t or "") for i, t in enumerate(texts)]
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert sum(abs(a - b) for a, b in zip(order, order[1:])) > 20 * len(order)


def test_repeated_and_few_rows(spark):
    docs = documents(spark, ["a", "b"])
    got = sharding.shuffle_into_shards(docs.union(docs), 8).collect()
    assert len(got) == 4 and len({(r.shard, r.slot) for r in got}) == 4
    assert sharding.shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_written_shards(spark, tmp_path):
    sharding.write_shards(sharding.shuffle_into_shards(documents(spark, ODD), 3), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(ODD)
