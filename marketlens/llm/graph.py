"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).checkpoint()
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root")).checkpoint()
    moved = edges.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.withColumnRenamed("root", "b"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``edges`` has two comparable columns ``a`` and ``b``; order, repeats and loops do not matter. Returns
    ``node`` and ``root``, one row per linked node. Alternates large-star and small-star steps, whose number
    grows with the logarithm of the graph's size; every round is checkpointed. A node with very many
    neighbours is never gathered: it is aggregated before the shuffle, and then joined with its checkpointed minimum,
    a join that adaptive execution can split.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
