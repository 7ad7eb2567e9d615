"""Language of texts by prediction by partial matching (PPM) over bytes.

Every language has a tree of byte contexts of up to ``ORDER`` bytes with frozen counts. The
code length of a byte is the negative log of its share after the longest context known to the
language; a byte that never followed that context pays an escape and is looked up after the
next shorter one. A text belongs to the language that codes all of it in the fewest bits.

The trees are fitted on a bounded sample of labelled texts, so they fit into every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices

ORDER = 4  # bytes of context; a run of ORDER + 1 bytes is packed into 64 bits
START = "\n" * ORDER  # the context before a text's first byte
SAMPLE_BYTES = 1 << 20  # training text per language, about
MOST_LANGUAGES = 200  # languages learned: those with the most text
WINDOW = 1 << 19  # bytes coded at a time
UNKNOWN = "und"


def lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case, each after ``START``, and the texts' sizes."""
    joined = pc.binary_join_element_wise(START, pc.utf8_lower(pc.fill_null(texts, "")), "")
    sizes = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset]
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8)[first:first + sizes.sum()], sizes - ORDER


def packed(data: np.ndarray) -> np.ndarray:
    """All runs of ORDER + 1 neighbouring bytes, the first byte in the top bits."""
    runs = np.zeros(max(len(data) - ORDER, 0), np.int64)
    for i in range(ORDER + 1):
        runs <<= 8
        runs |= data[i:i + len(runs)]
    return runs


class _Level:
    """Rows of ``values`` by key; a sparse hash table finds most keys in one step."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values
        self.bits = min(22, max(8, len(keys).bit_length() + 2))
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's row, and whether it has one."""
        at = self.slots[self._slot(keys)]
        found = self.keys[at] == keys
        other = np.flatnonzero(~found)
        at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        found[other] = self.keys[at[other]] == keys[other]
        return at, found


class ContextTrees:
    """The context trees of several languages, with every byte's code length worked out beforehand."""

    def __init__(self, languages: list[str], language: np.ndarray, runs: np.ndarray, n: np.ndarray) -> None:
        """``runs`` were seen ``n`` times in texts of the language at place ``language`` of the list."""
        self.languages = languages
        self.codes: list[_Level] = []  # by order: bits of a context and its next byte, per language
        self.escapes: list[_Level] = []  # by order: bits to leave a context, none where it was never seen
        many = len(languages)
        for order in range(ORDER + 1):
            keys, at = np.unique(runs & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(at * many + language, n, len(keys) * many).reshape(-1, many)
            contexts, first, context = np.unique(keys >> 8, return_index=True, return_inverse=True)
            total = np.add.reduceat(counts, first)
            kinds = np.add.reduceat((counts > 0).astype(float), first)
            escape = -np.log2(np.where(total > 0, kinds, 2) / np.where(total > 0, 2 * total, 2))
            shorter = 8.0
            if order:
                lower = self.codes[-1]
                shorter = lower.values[lower.find(keys & ((1 << 8 * order) - 1))[0]]
            seen = counts > 0
            hit = -np.log2(np.where(seen, 2 * counts - 1, 1) / np.where(seen, 2 * total[context], 1))
            self.codes.append(_Level(keys, np.where(seen, hit, escape[context] + shorter).astype(np.float32)))
            self.escapes.append(_Level(contexts, escape.astype(np.float32)))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The code length of each run's last byte after the others, one column per language."""
        result = open_ = None
        for order in range(ORDER, -1, -1):
            keys = (runs if open_ is None else runs[open_]) & ((1 << 8 * (order + 1)) - 1)
            at, found = self.codes[order].find(keys)
            if open_ is None:
                result, open_ = self.codes[order].values[at], np.flatnonzero(~found)
                result[open_] = 0
                keys = keys[open_]
            else:
                result[open_[found]] += self.codes[order].values[at[found]]
                open_, keys = open_[~found], keys[~found]
            if not len(open_):
                return result
            at, found = self.escapes[order].find(keys >> 8)
            result[open_[found]] += self.escapes[order].values[at[found]]
        result[open_] += 8
        return result

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """The bits that each whole text takes, one column per language."""
        data, sizes = lowered(texts)
        starts = np.cumsum(sizes + ORDER) - sizes - ORDER
        ends, total = starts + sizes, np.zeros((len(sizes), len(self.languages)))
        for at in range(0, max(len(data) - ORDER, 0), WINDOW):
            value = self.bits(packed(data[at:at + WINDOW + ORDER]))
            sums = np.zeros((len(value) + 1, value.shape[1]))
            np.cumsum(value, axis=0, out=sums[1:])
            here = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(value)))
            total[here] += sums[np.clip(ends[here] - at, 0, len(value))] - sums[np.clip(starts[here] - at, 0, len(value))]
        return total


def _count(batches):
    """How often each language's texts hold each run."""
    for batch in batches:
        for part in slices(batch, "text"):
            languages = part.column("lang")
            for language in pc.unique(languages).to_pylist():
                data, sizes = lowered(part.column("text").filter(pc.equal(languages, language)))
                runs, ends = packed(data), np.cumsum(sizes + ORDER)
                inside = np.ones(len(data), bool)
                inside[(ends[:, None] - 1 - np.arange(ORDER)).ravel()] = False
                runs, n = np.unique(runs[inside[:len(runs)]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(runs), pa.string()), pa.array(runs), pa.array(n)], ["lang", "run", "n"])


def fit(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, most_languages: int = MOST_LANGUAGES) -> ContextTrees | None:
    """Context trees learned from the ``text`` and ``lang`` of labelled documents.

    Each of the ``most_languages`` languages with the most text gives about ``sample_bytes`` of
    it, drawn by whole texts; equal texts are drawn together and count once. Rows without a text
    or a language are not used. Returns None if nothing is left to learn from.
    """
    rows = docs.select("text", "lang").where("lang is not null and text <> ''")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))  # the draw takes the first places, at least one text
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.min(place).alias("first")).orderBy(
        F.desc("size"), "lang").limit(most_languages).collect()
    if not sizes:
        return None
    last = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, max(r.first, int(sample_bytes / r.size * (1 << 30))))])
    counts = rows.where(place <= last[F.col("lang")]).distinct().mapInArrow(_count, "lang string, run long, n long").groupBy("lang", "run").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counts.column("lang")).to_pylist())
    return ContextTrees(languages, pc.index_in(counts.column("lang"), pa.array(languages)).to_numpy().astype(np.int64),
                        counts.column("run").to_numpy(), counts.column("n").to_numpy())


def _predict(model: ContextTrees):
    names = pa.array(model.languages)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                bits = model.code_lengths(part.column("text"))
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("has_letter"), names.take(pa.array(best)), pa.array(chance)],
                    ["doc_id", "has_letter", "lang_pred", "score"])
    return run


def predict(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``, the language's chance.

    Only ``doc_id`` and ``text`` are used. A text that is NULL or holds no letter gets ``und``
    with score 0, and so does every text if there is no model. Of languages that code a text
    equally well the first by name is chosen. Repeated rows are judged each.
    """
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", has_letter.alias("has_letter"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    key = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_predict(model), f"doc_id {key}, has_letter boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))
