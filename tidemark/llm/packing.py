"""Pack tokenized documents into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size. In each group, full sequences
are cut off long documents and the rest is packed first-fit decreasing: pieces go, longest
first, into the first open sequence with room, found in a tournament tree of free space.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import text_blocks
from tidemark.llm.tokens import WordTokenizer, slices
from tidemark.session import use_small_batches

LENGTH = 4096
GROUP_BYTES = 16 << 20
SLICE_BYTES = 1 << 20  # of text that a worker tokenizes at once
END_ID = 2


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item (every size at most ``capacity``); bins are numbered from 0."""
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i]: the most free space among the leaves below i
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, i = sizes[item], 1
        while i < leaves:
            i *= 2
            if room[i] < size:
                i += 1
        bins[item] = i - leaves
        room[i] -= size
        while i > 1:
            i //= 2
            room[i] = max(room[2 * i], room[2 * i + 1])
    return bins


def _tokenize(spec: str, end_id: int):
    def run(batches):
        tokenizer = WordTokenizer.shared(spec)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = [x.tobytes() + end for x in tokenizer.encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("group"), part.column("doc_id"), pa.array(ids, pa.binary())], ["group", "doc_id", "ids"])
    return run


def _pack_group(length: int, width: int):
    def run(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        docs = [np.frombuffer(x.as_buffer(), f"<u{width}") for x in table.column("ids")]
        keys, out, full = table.column("doc_id").to_pylist(), [], 0
        for d, ids in enumerate(docs):
            for start in range(0, len(ids) - length + 1, length):
                out.append((d, start, length, full, 0))
                full += 1
        rest = [d for d, ids in enumerate(docs) if len(ids) % length]
        sizes = [len(docs[d]) % length for d in rest]
        filled: dict[int, int] = {}
        for d, size, at in zip(rest, sizes, first_fit_decreasing(sizes, length), strict=True):
            out.append((d, len(docs[d]) - size, size, full + at, filled.get(at, 0)))
            filled[at] = filled.get(at, 0) + size
        pieces = [docs[d][start:start + size].astype("<u4").tobytes() for d, start, size, _, _ in out]
        column = lambda values: pa.array(values, pa.int64())
        return pa.table({
            "doc_id": pa.array([keys[d] for d, *_ in out], table.schema.field("doc_id").type),
            "start": column([x[1] for x in out]), "length": column([x[2] for x in out]),
            "ids_crc32": column([zlib.crc32(p) for p in pieces]),
            "doc_tokens": column([len(docs[x[0]]) for x in out]),
            "sequence_id": column([(group << 32) + x[3] for x in out]), "offset": column([x[4] for x in out]),
            "token_ids": pa.array(pieces, pa.binary()),
        })
    return run


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH, end_id: int = END_ID,
         group_bytes: int = GROUP_BYTES, seed: int = 41) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``token_ids`` holds the ids as little-endian 32-bit integers, ``ids_crc32`` their checksum.
    Every row of ``docs`` is a document of its own, also when ids repeat or are NULL; a NULL or
    empty text is just the end id. ``tokenizer_file`` defaults to the word-level BPE in the
    folder that TOKENIZER_DIR names. Columns other than ``doc_id`` and ``text`` are not used.
    """
    use_small_batches(docs.sparkSession)
    path = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    spec = path.read_text(encoding="utf-8")
    width = WordTokenizer(spec).dtype.itemsize
    rows = docs.select("doc_id", "text")
    groups = text_blocks(rows, group_bytes)
    key = dict(rows.dtypes)["doc_id"]
    tokens = rows.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(groups))).mapInArrow(
        _tokenize(spec, end_id), f"group long, doc_id {key}, ids binary")
    return tokens.groupBy("group").applyInArrow(
        _pack_group(length, width),
        f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, token_ids binary")
