"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.storage import stored


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """(node, neighbour, least): each pair with the node's smallest neighbour, itself included."""
    least = neighbours.groupBy("node").agg(F.min("to").alias("least"))
    return neighbours.join(least, "node").withColumn("least", F.least("node", "least"))


def _are_stars(edges: DataFrame) -> bool:
    """Does every node have one neighbour, which hangs on nothing itself?"""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("to", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return seen.where((F.col("hangs") > 1) | ((F.col("hangs") > 0) & (F.col("holds") > 0))).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns `node`, `component`.

    `edges` has columns `a` and `b`; repeated edges and loops don't matter. Each pass hangs larger
    neighbours, then smaller ones, on the smallest neighbour, until every component is a star;
    passes grow with the logarithm of the longest path. A node of any degree is aggregated before
    the shuffle and joined back.
    """
    stars = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    )
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = _to_smallest(both).where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
        small = _to_smallest(large.distinct())
        hung = small.select("to", "least").union(small.select("node", "least")).toDF("node", "to")
        stars = stored(hung.where(F.col("node") != F.col("to")).distinct(), "components")
        if _are_stars(stars):
            return stars.select("node", F.col("to").alias("component"))
