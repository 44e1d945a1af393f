"""Connected groups of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.storage import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other or has others hanging on it."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"))))).select("col.*")
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("always"))
    return nodes.filter((F.col("times") > 1) | ((F.col("times") == 1) & (F.col("always") == 0))).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member of the group of each node that has an edge.

    ``edges`` has columns ``a`` and ``b``; the result ``id`` and
    ``component``, one row per node. Each pass first hangs the larger
    neighbours of every node, then the smaller ones, onto its smallest
    neighbour, until every group is a star around its smallest member. Passes
    grow with the logarithm of a group's diameter, and no task gathers a
    group: smallest neighbours are aggregates, joined back to the edges. Groups
    found earlier can be given as edges from each node to its component; they
    are stars already, so only what new edges join takes further passes.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "edges")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        large = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b"))
        large = stored(large, "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        edges = stored(small, "edges")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
