"""Connected components of a link table, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import Stages, cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component bears its smallest node.

    Each round ties every node's larger neighbours to its smallest one, then the smaller ones,
    until all links lead to the component's smallest node. Links are written to the shared
    folder each round and never gathered; the number of rounds grows with the logarithm of
    the longest chain.
    """
    with Stages() as stages:
        links = stages.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        before = None
        while True:
            state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
            if state == before or not state[0]:
                return cut_lineage(links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                    links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()), "components")
            before = state
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            # The larger end of a link keeps one link to its least neighbour, its others go there too.
            down = large.distinct()
            root = down.groupBy("a").agg(F.min("b").alias("m"))
            small = down.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            links, last = stages.store(small.unionByName(root.withColumnRenamed("m", "b")).distinct(), "links"), links
            stages.drop(last)
