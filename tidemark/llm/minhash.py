"""Near-duplicate documents by word shingles: one-permutation MinHash, then an exact check.

A text's shingle hashes are dealt into bins by their top bits; the least hash of each bin is
its signature, and empty bins borrow from bins picked in a random order of their own. Bands
of the signature are bucket keys. In a bucket every text is paired with one centre only, a
different one per band, so a bucket of n texts gives n - 1 pairs. Buckets that still hold
several groups get a second centre, the text that agrees with most others. Pairs count as
links only after their full shingle sets are compared.

A last join finds every link between groups that is still missing. Two similar sets share one
of their first few shingles in any fixed order of all shingles, so only texts of different
groups that meet in such a shingle are compared. Frequent shingles come last in the order.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.scoring import text_words
from tidemark.llm.tokens import slices
from tidemark.session import Stages, cut_lineage, use_small_batches

BINS, BANDS = 128, 32
RANGES = 8  # of shingles, joined one after another
TEXT_PARTS = 4  # in which texts are picked for a closer look
SLICE_BYTES = 1 << 20  # of text, shingled at a time
_rng = np.random.default_rng(20240607)
#: For each bin, the order in which it asks other bins for a value when it is empty.
DONORS = np.argsort(_rng.random((BINS, BINS)), axis=1)
#: Share of the groups that frequent shingles are counted in, and how many shingles are told apart at most.
SAMPLE_SHARE, FREQUENT = 0.1, 500_000
FACTORS = _rng.integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``size``-word shingles.

    A text with fewer words has one, its whole sequence; a text without words has none.
    """
    from xxhash import xxh64_intdigest

    lists = text_words(texts)
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    words = np.fromiter(map(xxh64_intdigest, names), np.uint64, len(names))[coded.indices.to_numpy(zero_copy_only=False)]
    full = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        full += words[i:i + len(full)] * FACTORS[i]
    full, out, start = _mix(full), [], 0
    for n in pc.list_value_length(lists).to_pylist():
        if n >= size:
            out.append(np.unique(full[start:start + n - size + 1]))
        else:
            part = words[start:start + n]
            out.append(_mix(np.array([(part * FACTORS[:n]).sum() + np.uint64(n)], np.uint64)) if n else part)
        start += n
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of one sorted, non-empty shingle set, one per band."""
    edges = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
    filled = np.diff(np.append(edges, len(shingles))) > 0
    donor = np.where(filled, np.arange(BINS), DONORS[np.arange(BINS), filled[DONORS].argmax(axis=1)])
    rows = shingles[edges[donor]].reshape(BANDS, -1)
    return _mix((rows * FACTORS[:rows.shape[1]]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def leading(shingles: np.ndarray, frequent: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a sorted set, as many as it takes to share one with any set similar by ``percent``.

    The order is the same for all sets: by rank for the sorted hashes ``frequent``, which come
    last, and by hash for all others.
    """
    n = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        shingles = shingles[np.argsort(np.where(frequent[at] == shingles, ranks[at], 0), kind="stable")]
    return shingles[:n].view(np.int64)


def _signatures(size: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), size)
                same = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                    pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "same", "bands"])
    return run


def _leading(size: int, percent: int, frequent: np.ndarray, ranks: np.ndarray):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([leading(s, frequent, ranks, percent) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n", "leading"])
    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])
    return run


def _sets_of(pairs: DataFrame, rows: DataFrame, size: int, stages: Stages) -> list[DataFrame]:
    """The shingle sets of all texts in ``pairs``, in parts.

    The parts are made one after another, so that few texts are shuffled at a time.
    """
    ids = stages.store(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "paired-texts")
    parts = []
    for part in range(TEXT_PARTS):
        of = lambda df: df.where(F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_PARTS)) == part)
        texts = of(rows).join(of(ids), "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
        parts.append(stages.store(texts.mapInArrow(_sets(size), "doc_id long, shingles array<long>"), "shingle-sets"))
    return parts


def _confirmed(pairs: DataFrame, sets: list[DataFrame], percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have ``percent`` of their union in common."""
    of = lambda side: reduce(DataFrame.unionByName, sets).select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(of("b"), "b").join(of("a"), "a").where(
        100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _frequent(rows: DataFrame, placed: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that recur in a sample of the groups, sorted, and their ranks from 1, the most frequent last.

    They only decide the order of shingles, so a missed one costs time but no link.
    """
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(SAMPLE_SHARE * (1 << 30))
    firsts = placed.where("doc_id = component").where(drawn).select("doc_id")
    counts = rows.where(drawn).join(firsts, "doc_id", "left_semi").mapInArrow(_sets(size), "doc_id long, shingles array<long>").select(
        F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1")
    found = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).toArrow().column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], len(found) - order


def _agreeing(keys: DataFrame, found: DataFrame, stages: Stages) -> DataFrame:
    """Pairs (a, b) of different groups: in every bucket with several groups, all with the text that shares most buckets."""
    placed = keys.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low <> high")
    inside = stages.store(placed.join(several.select("band", "key", "n"), ["band", "key"]), "open-buckets")
    met = inside.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = inside.join(met, "doc_id").groupBy("band", "key").agg(
        F.max_by(F.struct(F.col("doc_id").alias("a"), F.col("component").alias("of_a")), F.struct("met", "doc_id")).alias("centre"))
    return inside.join(centres.select("band", "key", "centre.*"), ["band", "key"]).where("component <> of_a").select(
        "a", F.col("doc_id").alias("b")).distinct()


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*[c if c == "shingle" else F.col(c).alias(f"{c}_{side}") for c in rows.columns])


def _fitting(met: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts of different groups that meet in a shingle early enough to be similar by ``percent``.

    What two sets share lies behind their first common shingle in either set. So a text has room
    only for partners up to a certain size, and others are never paired with it. Groups are paired
    before their texts, so texts of one large group never meet each other.
    """
    texts = met.select("shingle", "component", "doc_id", "n", F.expr(f"{100 + percent} * (n - at) - {percent} * n").alias("room"))
    groups = texts.groupBy("shingle", "component").agg(F.min("n").alias("n"), F.max("room").alias("room"))
    fits = f"{percent} * n_a <= room_b and {percent} * n_b <= room_a"
    apart = _side(groups, "a").join(_side(groups, "b"), "shingle").where(f"component_a < component_b and {fits}")
    for side in "ab":
        apart = apart.drop(f"n_{side}", f"room_{side}").join(_side(texts, side), ["shingle", f"component_{side}"]).where(fits)
    return apart.select("doc_id_a", "n_a", "doc_id_b", "n_b").distinct()


def _missing(leads: DataFrame, percent: int, stages: Stages) -> DataFrame:
    """All pairs (a, b) of different groups that can still be similar by ``percent``.

    ``leads`` has each text's ``doc_id``, ``component``, ``n`` shingles and its ``leading`` ones.
    Shingles are handled in ranges, one after another, so that little is shuffled at a time.
    """
    met = []
    for part in range(RANGES):
        rows = leads.select("doc_id", "component", "n", F.posexplode("leading").alias("at", "shingle")).where(
            F.pmod("shingle", F.lit(RANGES)) == part)
        several = rows.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
        met.append(stages.store(rows.join(several, "shingle"), "open-shingles"))
    met = reduce(DataFrame.unionByName, met)
    shared = met.groupBy("doc_id", "n").agg(F.collect_set("shingle").alias("shared"))
    # Of the set whose leading part ends first in the order, all that it shares lies in both leading
    # parts or in its rest.
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    rest = F.expr(f"({percent} * greatest(n_a, n_b) + 99) div 100 - 1")
    return _fitting(met, percent).join(_side(shared, "a"), ["doc_id_a", "n_a"]).join(_side(shared, "b"), ["doc_id_b", "n_b"]).where(
        (100 + percent) * (common + rest) >= percent * (F.col("n_a") + F.col("n_b"))).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked whose shingle sets overlap by ``percent`` of their union; a component is
    all that links reach, named by its smallest id, whose document is the one kept. Texts with
    equal sets are settled by one grouping, whatever their number, and only their smallest id
    is compared further. NULL texts and texts without words are linked with nothing. Rows that
    share an id belong together; rows without an id are kept. Other columns are not used.
    """
    use_small_batches(docs.sparkSession)
    with Stages() as stages:
        return cut_lineage(_grouped(docs.select("doc_id", "text"), size, percent, stages), "near-duplicates")


def _grouped(rows: DataFrame, size: int, percent: int, stages: Stages) -> DataFrame:
    store = stages.store
    marks = store(rows.mapInArrow(_signatures(size), "doc_id long, n_shingles long, same binary, bands array<long>"), "signatures")
    firsts = store(marks.where("n_shingles > 0 and doc_id is not null").groupBy("same").agg(
        F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first")).select("same", "first.*"), "first-copies")
    keys = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    centres = keys.groupBy("band", "key").agg(
        F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = store(keys.withColumnRenamed("doc_id", "b").join(centres, ["band", "key"]).where("a <> b").groupBy("a", "b").agg(
        F.count("*").alias("bands")), "candidate-pairs")
    sets = _sets_of(pairs, rows, size, stages)
    # Most texts join their group through their likeliest centre; the other pairs are compared
    # only where they could still connect two groups.
    likely = pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("a"))
    found = components(_confirmed(likely, sets, percent))
    group = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    apart = pairs.join(group("a"), "a", "left").join(group("b"), "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b").join(likely, ["a", "b"], "left_anti")
    joined = lambda found, links: components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))
    found = joined(found, _confirmed(apart.unionByName(_agreeing(keys, found, stages)).distinct(), sets, percent))
    stages.drop(*sets, pairs)
    placed = store(firsts.select("doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed-texts")
    leads = store(rows.mapInArrow(_leading(size, percent, *_frequent(rows, placed, size)), "doc_id long, n long, leading array<long>").join(
        placed, "doc_id"), "leading-shingles")
    missing = store(_missing(leads, percent, stages), "missing-pairs")
    stages.drop(leads)
    found = joined(found, _confirmed(missing, _sets_of(missing, rows, size, stages), percent))
    named = firsts.select("same", F.col("doc_id").alias("node")).join(found, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull())


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that :func:`near_duplicates` does not keep."""
    return docs.join(near_duplicates(docs, size, percent).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
