"""Token ids of whole texts by a public word-level BPE, with each word encoded once per worker."""

from __future__ import annotations

import os
import re
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Latin letters with at most one mark behind them: split in two, such words share stems.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?)]?)")
MEMO_WORDS = 1_000_000


def worker_cache() -> dict:
    """A dict that lives as long as this Python worker, over all of its tasks."""
    return sys.modules.setdefault("_tidemark_worker", types.ModuleType("_tidemark_worker")).__dict__


class WordTokenizer:
    """Encodes with a tokenizer that drops white space and marks word ends, given as its JSON.

    White space separates the tokenizer's words, so a text's ids are those of its chunks one
    after another; each distinct stem is encoded once and remembered.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.ends = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        self.memo: dict[str, bytes] = {}

    @classmethod
    def shared(cls, spec: str) -> WordTokenizer:
        """This worker's tokenizer for ``spec``; it starts no threads, as Spark runs a task on every core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = worker_cache()
        if ("tokenizer", spec) not in cache:
            cache["tokenizer", spec] = cls(spec)
        return cache["tokenizer", spec]

    def _encode_stems(self, stems: list[str]) -> None:
        """Encode letter-only stems in one text; every stem ends at a word-end token."""
        for at in range(0, len(stems), 4096):
            part = stems[at:at + 4096]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, self.dtype)
            stops = (np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize
            if len(stops) == len(part):
                raw, start = ids.tobytes(), 0
                for stem, stop in zip(part, stops.tolist(), strict=True):
                    self.memo[stem], start = raw[start:stop], stop
            else:
                self._encode_apart(part)

    def _encode_apart(self, chunks: list[str]) -> None:
        for at in range(0, len(chunks), 1024):
            part = chunks[at:at + 1024]
            for chunk, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.memo[chunk] = np.array(e.ids, self.dtype).tobytes()

    def _learn(self, chunks: list[str]) -> None:
        simple = {c: (m[1].lower(), m[2]) for c in chunks if (m := SIMPLE.fullmatch(c))}
        self._encode_apart([c for c in chunks if c not in simple])
        self._encode_stems([s for s in dict.fromkeys(s for s, _ in simple.values()) if s not in self.memo])
        self._encode_apart([m for m in {m for _, m in simple.values()} if m and m not in self.memo])
        for chunk, (stem, mark) in simple.items():
            self.memo[chunk] = self.memo[stem] + self.memo[mark] if mark else self.memo[stem]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        found = [*map(self.memo.get, chunks)]
        if new := [c for c, ids in zip(chunks, found, strict=True) if ids is None]:
            self._learn(new)
            found = [*map(self.memo.get, chunks)]
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text (none for NULL)."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        chunks = lists.flatten().dictionary_encode()
        table = self._chunks(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // self.dtype.itemsize
        flat = np.frombuffer(b"".join(table), self.dtype)
        starts, which = np.cumsum(sizes) - sizes, chunks.indices.to_numpy(zero_copy_only=False)
        each = sizes[which]
        ends = np.cumsum(each)
        ids = flat[np.repeat(starts[which] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]
        return np.split(ids, bounds[:-1]) if len(texts) else []


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20):
    """``batch`` in consecutive slices of about ``most_bytes`` of text, to bound memory.

    Once they are used up, memory that Arrow keeps for later goes back to the system, as
    workers live on and share a machine with the JVM.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part, start = np.cumsum(sizes) // most_bytes, 0
    for end in [*(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()
