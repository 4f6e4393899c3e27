"""Connected components of a graph that no machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.session import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links (a, b)`` but the roots; a root is the smallest
    node of its component.

    Alternates two steps until all nodes point to roots: each node hands the smallest of its neighbours
    to its larger neighbours, then to its smaller ones.  Paths halve at each turn, so the number
    of turns grows with the logarithm of the longest.  Smallest neighbours are stored before
    they are joined, which lets Spark split the join of a node with very many neighbours.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    while not is_flat(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = stored(both.groupBy("node").agg(F.min("root").alias("low")), "smallest-neighbours")
        larger = stored(both.join(least, "node").where("root > node")
                        .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct(), "links")
        least = stored(larger.groupBy("node").agg(F.min("root").alias("low")), "smallest-neighbours")
        smaller = larger.join(least, "node")
        edges = stored(smaller.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .unionByName(least.select("node", F.col("low").alias("root"))).distinct(), "links")
    return edges


def is_flat(edges: DataFrame) -> bool:
    """Whether every node has one root and no root has another."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
