"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import pin


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links in columns ``a`` and ``b``, numbers or strings.

    Returns ``node`` and ``component`` (smallest node reachable) for every linked node.

    Each round moves a node's larger neighbours, then its smaller ones, to the smallest
    node it knows, so stars replace chains in a number of rounds that grows with the
    logarithm of the longest chain. Every round is stored in the checkpoint folder; the
    driver only compares two totals to see that nothing moved.
    """
    edges = pin(links.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node whose neighbours are all smaller keeps its link to the lowest of them.
        large = large.unionByName(lowest.where(F.col("m") < F.col("u")).select("u", F.col("m").alias("v"))).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = pin(small)
        totals = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if totals == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = totals
