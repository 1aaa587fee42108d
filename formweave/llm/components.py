"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.storage import Tables


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest one, then every node's smaller
    neighbours are.  The links end as stars around the smallest nodes.  Both
    steps are a combined minimum and a join, so a node with very many links
    is never gathered in one task.  Nodes without links don't appear.
    """
    tables = Tables(spark, "components")
    edges = tables.keep(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = tables.keep(stars.distinct())
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = tables.keep(moved.union(lowest.select("a", "low")).distinct())
        tables.drop(edges, stars)
        edges, before, mark = after, mark, _fingerprint(after)
        if mark == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
