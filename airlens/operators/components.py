"""Connected components of a graph kept as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.config import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the (a, b) edges with the smallest node it can reach.

    Each pass ties the larger neighbours of every node to the smallest one,
    first among all neighbours and then among the smaller ones. Long chains
    shrink by a factor each pass, so the number of passes grows with the
    logarithm of a component's length. No neighbour list is ever gathered:
    a node with very many edges only takes part in a minimum and a join.
    Null ends and loops are ignored. Returns (node, component); nodes
    without an edge to another node are not listed.
    """
    links = edges.select("a", "b").where("a <> b")
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = tied.groupBy("a").agg(F.min("b").alias("m"))
        moved = tied.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
