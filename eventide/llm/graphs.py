"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import saved


def components(edges: DataFrame) -> DataFrame:
    """From undirected edges ``a, b``, return ``node, root``: the least node that each is linked to.

    Every round hangs the neighbours of each node on their least one, first the greater
    neighbours, then the smaller ones, until only stars are left.  Roots have no row of their own.
    """

    def print_of(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (now := print_of(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        large = saved(large)
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = saved(small.unionByName(least.withColumnRenamed("root", "b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
