"""Mix sources to target weights by temperature.

A source with token share p gets weight p**a / sum(p**a). The exponent a (1 keeps the
natural mix, 0 makes sources equal) is bisected until the mix reaches a wanted entropy or
repeats no source more often than allowed. Weights become whole documents: each source's
documents lie in blocks, every pass over a source visits its blocks in a new random order,
and a pass ends where the source's token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import WORD
from tidemark.session import cut_lineage

BLOCK_TOKENS = 2_000_000
STEPS_AT_ONCE = 5  # halvings of the exponent's range settled by one job
RESULT = ("epoch", "place")


def find_exponent(sources: DataFrame, max_repeats: float | None = None,
                  min_entropy: float | None = None, steps: int = 20) -> float:
    """Bisect the exponent over ``sources`` (``tokens`` per source, all positive).

    The largest exponent in [0, 1] whose mix has at least ``min_entropy`` nats, or else the
    smallest that repeats no source more than ``max_repeats`` times as often as the least
    repeated one. Where even 0 stays below the entropy wanted, the answer is 0.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    most = float(sources.agg(F.max("tokens")).first()[0] or 1)
    low, high = 0.0, 1.0
    share = F.col("tokens") / most
    weight = F.pow(share, "a")
    for done in range(0, steps, STEPS_AT_ONCE):
        now = min(STEPS_AT_ONCE, steps - done)
        # One job tries every exponent that the next few halvings can reach.
        reachable = [low + (high - low) * i / 2**now for i in range(1, 2**now)]
        tried = {a: values for a, *values in sources.select("tokens", F.explode(F.lit(reachable)).alias("a")).groupBy("a").agg(
            F.sum(weight), F.sum(weight * F.log(weight)), F.max(weight / share)).collect()}
        if not tried:
            return 1.0
        for _ in range(now):
            a = (low + high) / 2
            total, spread, repeats = tried[a]
            if max_repeats is not None:
                low, high = (low, a) if repeats <= max_repeats else (a, high)
            else:
                low, high = (a, high) if math.log(total) - spread / total >= min_entropy else (low, a)
    return high if max_repeats is not None else low


def mix(docs: DataFrame, max_repeats: float | None = 1.5, min_entropy: float | None = None,
        seed: int = 29, block_tokens: int = BLOCK_TOKENS, source: str = "source",
        text: str = "text") -> DataFrame:
    """``docs`` repeated to the weights found, with ``epoch`` (0 first) and ``place`` in [0, 1).

    Every row appears in epoch 0, so nothing is lost: the total is the smallest at which the
    least repeated source is read once in full. Reading in order of ``place`` meets each
    source at its weight all along. A NULL source counts as the source with the empty name;
    rows without words take no budget and appear once; equal rows are kept apart only by
    their number. Input columns named like the two results are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in RESULT]
    rows = docs.select(
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("of"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), *names).alias("lot"), F.struct(*names).alias("record"))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    rows = rows.withColumn("block", F.pmod("lot", F.lit(total // block_tokens + 1)))
    blocks = cut_lineage(rows.groupBy("of", "block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    sources = blocks.groupBy("of").agg(F.sum("tokens").alias("tokens"))
    a = find_exponent(sources.where("tokens > 0"), max_repeats, min_entropy)
    most = float(sources.agg(F.max("tokens")).first()[0] or 1)
    repeats = F.when(F.col("tokens") > 0, F.pow(most / F.col("tokens"), F.lit(1 - a))).otherwise(1.0)
    passes = (
        blocks.join(sources.select("of", F.greatest(repeats, F.lit(1.0)).alias("repeats"),
                                   F.col("tokens").alias("of_tokens")), "of")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
    )
    order = Window.partitionBy("of", "epoch").orderBy(F.xxhash64(F.lit(seed), "of", "epoch", "block"), "block")
    passes = passes.select(
        "of", "block", "epoch", (F.col("repeats") * F.col("of_tokens")).alias("budget"),
        (F.sum("tokens").over(order) - F.col("tokens") + F.col("epoch") * F.col("of_tokens")).alias("start"))
    inside = Window.partitionBy("of", "block").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(passes, ["of", "block"])
    at = F.col("start") + F.col("before")
    return placed.where((F.col("epoch") == 0) | ((at < F.col("budget")) & (F.col("tokens") > 0))).select(
        "record.*", "epoch", F.least(at / F.greatest("budget", F.lit(1.0)), F.lit(1 - 1e-9)).alias("place"))
