"""Score texts by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts: the chance of a byte is its share after the longest
context seen in training; a byte new to that context pays an escape (method D) and is looked
for after the next shorter one, leaving out the bytes already ruled out. Nothing of the model
is held in one place. Documents lie in blocks; each block lists the words and byte runs it
has, Spark sums their counts over the corpus and computes each run's log probability once,
and every block gets back just the entries its own texts need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices
from tidemark.session import Stages, cut_lineage

ORDER = 5  # bytes of context; a run of ORDER + 1 bytes is packed into 64 bits
SHORTEST = 2
END = "\n"  # ends a text and fills the context before it; no word holds it
BLOCK_BYTES = 32 << 20
SLICE_BYTES = 1 << 20  # of text handled at a time; a task needs some 30 times as much memory for it
COUNTS = "block long, word string, run long, n long"


def text_words(texts: pa.Array) -> pa.Array:
    """Lists of words, A-Z lower-cased, white space dropped."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    keep = pc.not_equal(words, "")  # a split leaves empty strings at either end
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])
    offsets = kept[np.concatenate([[0], np.cumsum(sizes)])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(keep))


def byte_runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text as runs of ORDER context bytes and the byte to predict, the end included.

    Returns the packed runs of all texts, where each text's runs start, and a mask that is
    False for the runs between two texts.
    """
    joined = pc.binary_join_element_wise(END * ORDER, pc.binary_join(words, " "), END, "")
    sizes = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset]
    raw = np.frombuffer(joined.buffers()[2], np.uint8)[first:first + ends[-1]]
    data = np.concatenate([raw, np.zeros(ORDER, np.uint8)])
    runs = np.zeros(len(raw), np.int64)
    for i in range(ORDER + 1):
        runs <<= 8
        runs |= data[i:i + len(raw)]
    valid = np.ones(len(raw), bool)
    valid[(ends[:, None] - 1 - np.arange(ORDER)).ravel()] = False
    return runs, ends - sizes, valid


def _sum_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(n, starts) if len(starts) else n


def _block_counts(rows: pa.RecordBatch) -> tuple[pa.Table, tuple[np.ndarray, np.ndarray]]:
    """Words and byte runs of some rows with their counts in training texts (0: only others have them)."""
    train = rows.column("train").to_numpy(zero_copy_only=False)
    words = text_words(rows.column("text"))
    coded = words.flatten().dictionary_encode()
    in_train = np.repeat(train, pc.list_value_length(words).to_numpy(zero_copy_only=False))
    n = np.bincount(coded.indices.to_numpy(zero_copy_only=False), in_train, len(coded.dictionary))
    runs, starts, valid = byte_runs(words)
    flag = np.repeat(train, np.diff(np.append(starts, len(runs))))
    runs <<= 1
    runs |= flag
    marked = runs[valid]
    marked.sort()
    at = np.flatnonzero(np.concatenate([[True], marked[1:] != marked[:-1]]))
    counted = pa.table({"word": pa.concat_arrays([coded.dictionary, pa.array([END])]),
                        "n": np.append(n, train.sum()).astype(np.int64)})
    return counted, _sum_by_key(marked[at] >> 1, np.diff(np.append(at, len(marked))) * (marked[at] & 1))


def _count(batches):
    """Each block's words and byte runs, once for all neighbouring rows of the block that this task reads."""
    words: dict[int, list] = {}
    runs: dict[int, tuple] = {}

    def finished(block: int) -> pa.RecordBatch:
        table = pa.concat_tables(words.pop(block)).group_by("word").aggregate([("n", "sum")]).combine_chunks()
        keys, totals = runs.pop(block)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(table.num_rows + len(keys), block)),
            pa.concat_arrays([*table.column("word").chunks, pa.nulls(len(keys), pa.string())]),
            pa.concat_arrays([pa.nulls(table.num_rows, pa.int64()), pa.array(keys)]),
            pa.concat_arrays([*table.column("n_sum").chunks, pa.array(totals.astype(np.int64))]),
        ], ["block", "word", "run", "n"])

    for batch in batches:
        pa.default_memory_pool().release_unused()  # a reused worker keeps what earlier tasks took
        for part in slices(batch, "text", SLICE_BYTES):
            blocks = part.column("block").to_numpy()
            for block in set(runs).difference(blocks.tolist()):
                yield finished(block)
            for block in np.unique(blocks).tolist():
                table, found = _block_counts(part.filter(pa.array(blocks == block)))
                words.setdefault(block, []).append(table)
                if block in runs:
                    found = _sum_by_key(*map(np.concatenate, zip(runs[block], found, strict=True)))
                runs[block] = found
    for block in list(runs):
        yield finished(block)


def log_chances(runs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log10 of the chance of each run's last byte after the bytes before it.

    ``runs`` are distinct and hold every run seen in training (``n`` > 0) that shares its last
    ``SHORTEST`` context bytes with any of them.
    """
    def look_up(keys, values, wanted):
        if not len(keys):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0)

    seen, result, open_ = n > 0, np.zeros(len(runs)), np.ones(len(runs), bool)
    longer = None  # of the context one byte longer: its runs, and how many bytes followed it
    for order in range(ORDER, SHORTEST - 1, -1):
        mask = (1 << 8 * (order + 1)) - 1
        keys, counts = _sum_by_key(runs[seen] & mask, n[seen])
        contexts, totals = _sum_by_key(keys >> 8, counts)
        _, kinds = _sum_by_key(keys >> 8, np.ones(len(keys)))
        context = (runs & mask) >> 8
        count, total, kind = look_up(keys, counts, runs & mask), look_up(contexts, totals, context), look_up(contexts, kinds, context)
        all_kinds = kind
        if longer is not None:
            above, wide, wide_kind = longer
            ruled_out = _sum_by_key(above >> 8, look_up(keys, counts, above & mask))
            total, kind = total - look_up(*ruled_out, wide), kind - wide_kind
        choice = open_ & (kind > 0)
        hit = choice & (count > 0)
        result[hit] += np.log10((2 * count[hit] - 1) / (2 * total[hit]))
        miss = choice & ~hit
        result[miss] += np.log10(kind[miss] / (2 * total[miss]))
        open_ &= ~hit
        longer = keys, context, all_kinds
    result[open_] -= np.log10(256 - all_kinds[open_])
    return result


def _resolve(table: pa.Table) -> pa.Table:
    runs, n = table.column("run").to_numpy(), table.column("n").to_numpy()
    return pa.table({"run": runs, "value": log_chances(runs, n)})


class _Lookup:
    """Values by 64-bit key: a sparse hash table, and binary search where two keys collide."""

    BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << self.BITS, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _score(docs: pa.Table, table: pa.Table) -> pa.Table:
    pa.default_memory_pool().release_unused()
    is_word = pc.is_valid(table.column("word"))
    words = table.select(["word", "value", "own"]).filter(is_word)
    known = words.column("word").combine_chunks()
    counts = words.column("value").to_numpy()
    chance = _Lookup(*(table.column(c).filter(pc.invert(is_word)).to_numpy() for c in ("run", "value")))
    pa.default_memory_pool().release_unused()
    end = counts[pc.index(known, END).as_py()] if docs.num_rows else 0
    out = []
    for batch in docs.to_batches():
        for part in slices(batch, "text", SLICE_BYTES):
            lists = text_words(part.column("text"))
            coded = lists.flatten().dictionary_encode()
            count = counts[pc.index_in(coded.dictionary, value_set=known).to_numpy(zero_copy_only=False)][
                coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0)
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            edges = np.concatenate([[0], np.cumsum(sizes)])
            total = lambda x, e=edges: np.diff(np.concatenate([[0.0], np.cumsum(x)])[e])
            keys, starts, valid = byte_runs(lists)
            value = np.zeros(len(keys))
            value[valid] = chance(keys[valid])
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "train": part.column("train"), "n_tokens": sizes + 1,
                "n_known": (total(count > 0) + (end > 0)).astype(np.int64),
                "log_counts": total(np.log10(count + 1)) + np.log10(end + 1),
                "score": np.add.reduceat(value, starts), "new_words": np.zeros(len(sizes), np.int64)}))
    result = pa.concat_tables(out).combine_chunks()
    fresh = np.zeros(result.num_rows, np.int64)
    fresh[0] = pc.sum(words.column("own")).as_py()  # the block's share of the vocabulary, on one row
    return result.set_column(result.num_columns - 1, "new_words", pa.array(fresh))


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Column:
    """Blocks of neighbouring rows of Parquet files, for the ``block`` argument of :func:`score`."""
    n, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    rows = max(1, int(n * block_bytes / max(size or 1, 1)))
    return F.xxhash64("_metadata.file_path", F.expr(f"_metadata.row_index div {rows}"))


def _scored(rows: DataFrame, stages: Stages) -> DataFrame:
    """Scores and word counts of ``rows`` (doc_id, text, train, block), block by block."""
    counts = stages.store(rows.select("text", "train", "block").mapInArrow(_count, COUNTS), "text-counts")
    same = Window.partitionBy("word")
    words = counts.where("word is not null").select(
        "block", "word", F.sum("n").over(same).cast("double").alias("value"),
        (F.min(F.when(F.col("n") > 0, F.struct("block", F.lit(0)))).over(same)["block"] == F.col("block")).alias("own"))
    runs = counts.where("run is not null").select("block", "run", "n")
    chances = stages.store(runs.groupBy("run").agg(F.sum("n").alias("n"))
                           .withColumn("context", F.expr(f"(run >> 8) & {(1 << 8 * SHORTEST) - 1}"))
                           .groupBy("context").applyInArrow(_resolve, "run long, value double"), "run-chances")
    table = words.groupBy("block", "word").agg(
        F.first("value").alias("value"), F.max(F.coalesce("own", F.lit(False)).cast("int")).alias("own")).unionByName(
        runs.select("block", "run").join(chances, "run"), allowMissingColumns=True)
    key = dict(rows.dtypes)["doc_id"]
    return rows.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(
        _score, f"doc_id {key}, train boolean, n_tokens long, n_known long, log_counts double, score double, new_words long")


def score(docs: DataFrame, train: Column, block: Column | None = None) -> DataFrame:
    """One row per document with ``score``, the log10 chance of its text under the model.

    ``train`` says which rows the model learns from. Texts are scored as lower-cased words with
    single blanks; a NULL text as an empty one. ``base_score`` is the same under single-word
    counts with add-one smoothing (``n_known`` of ``n_tokens`` words occur in training, the
    text's end counting as one; ``train_tokens`` is their number). ``block`` keeps neighbours
    together; by default rows are spread by id. Repeated rows are scored each; only ``doc_id``
    and ``text`` are used.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(64)) if block is None else block
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"), block.cast("long").alias("block"))
    with Stages() as stages:
        scored = cut_lineage(_scored(rows, stages), "text-scores")
    tokens, vocabulary = scored.agg(F.sum(F.when(F.col("train"), F.col("n_tokens"))), F.sum("new_words")).first()
    smooth = (tokens or 0) + (vocabulary or 0) + 1
    return scored.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(smooth)))).alias("base_score"), "score")
