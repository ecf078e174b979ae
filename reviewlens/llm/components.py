"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.stages import saved


def connect(links: DataFrame) -> DataFrame:
    """(node, root): for every node of ``links`` (a, b), the smallest node reachable from it.

    Links are replaced until each component is a star around its smallest node.  Two steps take turns:
    a node's larger neighbours move to its smallest neighbour, then its smaller ones do.  Every round
    about halves the longest path, and is written as a table.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        parents = edges.select(F.col("a").alias("b"), F.lit(1).alias("above")).distinct()
        links_left, nodes, chained = edges.join(parents, "b", "left").agg(F.count("*"), F.count_distinct("a"), F.count("above")).first()
        if links_left == nodes and not chained:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
