"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (columns a and b) with its component's smallest node.

    Returns ``node`` and ``label``. Each step ties every node's greater neighbours, and then
    its smaller ones, to the smallest of them, until nothing changes; the number of
    steps grows with the logarithm of the longest path. Only minima are
    gathered per node, so a node with very many links is no burden.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())

    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a")
        edges = cut_lineage(tied.select("a", F.col("least").alias("b")).union(tied.select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .filter("a > b").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select("b", "b").distinct())
