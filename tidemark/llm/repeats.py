"""Remove every passage of a fixed length that also occurs elsewhere in the corpus.

Equal passages must meet before suffix arrays can compare them. Each ``LENGTH``-byte window
has an anchor, the byte run with the least hash in it, so equal windows have equal anchors at
equal offsets. Windows that share an anchor form a piece. Pieces whose anchor occurs once hold
no repeat; pieces that occur twice as a whole are repeats throughout. The rest, pieces around
the same anchor that differ somewhere, go to shards by anchor, and a suffix array of each
shard with its common prefixes shows which windows recur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.suffixes import common_prefixes, suffix_array
from tidemark.llm.tokens import slices
from tidemark.session import cut_lineage

LENGTH = 200
ANCHOR = 40
POSITION_BITS = 28  # of a sliding minimum; the rest holds the hash
SHARD_PIECES = 4_000

_rng = np.random.default_rng(77)
BYTE_VALUES = _rng.integers(1 << 63, size=256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima inside blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, over texts laid end to end.

    Returns each run's text, its first window's start in ``data``, its number of windows, and
    64-bit hashes of its anchor and of all its bytes.
    """
    starts = np.concatenate([[0], ends[:-1]])
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    back = _powers(pow(BASE, -1, 1 << 64), len(data))
    anchors = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = _sliding_least((anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
    spots = (least & low).astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), ends - starts)[:len(spots)]
    valid = np.flatnonzero(np.arange(len(spots)) + length <= ends[doc])
    if not len(valid):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    new = np.flatnonzero(np.concatenate([[True], (spots[valid[1:]] != spots[valid[:-1]]) | (doc[valid[1:]] != doc[valid[:-1]])]))
    first, count = valid[new], np.diff(np.append(new, len(valid)))
    last = first + count - 1 + length
    whole = _mix((sums[last] - sums[first]) * back[first] + count.astype(np.uint64))
    return doc[first], first, count, anchors[spots[first]], whole


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each ends."""
    joined = "".join(texts.fill_null("").to_pylist()).encode()
    return np.frombuffer(joined, np.uint8), np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))


def _pieces(length: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                data, ends = _raw(part.column("text"))
                doc, first, count, anchor, whole = pieces(data, ends, length)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    part.column("row").take(pa.array(doc)), pa.array((first - starts[doc]).astype(np.int64)),
                    pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                ], ["row", "start", "windows", "anchor", "piece"])
    return run


def _cut_out(length: int):
    """The bytes of chosen pieces."""
    def run(batches):
        for batch in batches:
            out = []
            for text, chosen in zip(batch.column("text").to_pylist(), batch.column("chosen").to_pylist(), strict=True):
                raw = text.encode()
                out += [{**c, "bytes": raw[c["start"]:c["start"] + c["windows"] + length - 1]} for c in chosen]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("bytes", pa.binary())]))
    return run


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each of ``parts``, the starts of the windows that occur more than once in all of them."""
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.append(np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int16) + 2, 0)
    ends = np.cumsum(sizes)
    text[ends - 1] = 1
    before, common = common_prefixes(text, suffix_array(text))
    hit = np.flatnonzero(common >= length)
    marked = np.zeros(len(text), bool)
    marked[hit] = marked[before[hit]] = True
    # Two parts may also agree on how they end; windows that reach past their part don't count.
    return [np.flatnonzero(marked[end - size:max(end - length, end - size)]) for end, size in zip(ends, sizes, strict=True)]


def _spans(starts: np.ndarray, length: int) -> list[dict]:
    """The bytes that windows at ``starts`` cover, as maximal runs."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    return [{"start": int(s[0]), "end": int(s[-1]) + length} for s in np.split(starts, cuts)]


def _compare(length: int):
    def run(table: pa.Table) -> pa.Table:
        found = repeated_windows(table.column("bytes").to_pylist(), length)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"anchor": table.column("anchor"), "piece": table.column("piece"),
                         "spans": pa.array([_spans(s, length) for s in found], span)})
    return run


def _remove(batches):
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw, out, at, n, last = (text or "").encode(), [], 0, 0, -1
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if end > at:
                    out.append(raw[at:max(start, at)])
                    n += start > last
                    at = last = end
            kept.append(b"".join([*out, raw[at:]]))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` with the UTF-8 bytes ``kept`` and counts of what was removed.

    A byte goes if a ``length``-byte string over it starts anywhere else in the input, its own
    text included; strings never cross texts and are judged on the input, so all copies go.
    ``n_spans`` counts the maximal runs removed. NULL texts count as empty. Repeated rows are
    copies of each other. Columns other than ``doc_id`` and ``text`` are not used.
    """
    key = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = cut_lineage(rows.select("row", "text").mapInArrow(
        _pieces(length), "row long, start long, windows int, anchor long, piece long"), "pieces")
    again = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("piece") != F.max("piece")).alias("mixed")).where("n > 1")
    met = cut_lineage(found.join(again.drop("n"), "anchor"), "met-pieces")
    kinds = met.groupBy("anchor", "piece").agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.min(F.struct("row", "start", "windows")).alias("one"))
    kinds = cut_lineage(kinds, "piece-kinds")
    texts = rows.repartition("row")
    chosen = kinds.where("mixed").groupBy("one.row").agg(F.collect_list(F.struct("anchor", "piece", "one.start", "one.windows")).alias("chosen"))
    shards = kinds.where("mixed").count() // SHARD_PIECES + 1
    compared = texts.join(chosen, "row").dropDuplicates(["row"]).select("text", "chosen").mapInArrow(
        _cut_out(length), "anchor long, piece long, bytes binary").groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(
        _compare(length), "anchor long, piece long, spans array<struct<start:long,end:long>>")
    whole = kinds.where("n > 1").select("anchor", "piece", F.array(F.struct(
        F.lit(0).cast("long").alias("start"), (F.col("one.windows") + length - 1).cast("long").alias("end"))).alias("spans"))
    spans = whole.unionByName(compared.where(F.size("spans") > 0))
    by_row = met.select("row", "start", "anchor", "piece").join(spans, ["anchor", "piece"]).select(
        "row", F.explode(F.transform("spans", lambda s: F.struct(
            (s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))).alias("span")).groupBy(
        "row").agg(F.collect_set("span").alias("spans"))
    return texts.join(by_row, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept binary")
