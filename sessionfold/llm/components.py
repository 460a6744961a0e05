"""Connected components of links that may join a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionfold.llm.tables import settle


def linked_to_least(edges: DataFrame) -> DataFrame:
    """Per node ``a``: its smallest neighbour (or itself) as ``least``, joined to its edges."""
    return edges.join(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has ``a`` and ``b``. Alternating star steps: all larger
    neighbours of a node move to its smallest neighbour, then all smaller ones
    do. Distances shrink at least by half, and no step gathers a node's
    neighbours: the smallest is a combinable minimum.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    known = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = linked_to_least(large)
        small = stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        edges = settle(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        known = now
