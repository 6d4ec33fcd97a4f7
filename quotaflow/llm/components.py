"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.frames import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the least of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for
    every node of ``links`` (columns a and b).

    Each round hangs the larger neighbours of every node on its smallest one,
    then does the same with the smaller neighbours, until stars remain. The
    number of rounds grows with the logarithm of the number of nodes; sums
    are made before rows are moved, so a node may have any number of links.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    state = None
    while True:
        both = _both_ways(edges)
        larger = both.join(_least_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"),
                                                                               F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a"))
                                                 .otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.distinct())
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
