"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.session import materialize


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with the smallest node among a and all its partners.

    The minimum is combined before the shuffle and joined back, so a node with very
    many partners is never gathered in one task.
    """
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return pairs.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the component's smallest node) for every node of ``links`` (``a, b``).

    Alternates two steps until nothing changes: hang every larger neighbour below a
    node's smallest neighbour, then do the same with the smaller ones. Each round
    at least halves the depth of the resulting trees. Rounds are written to the
    shared checkpoint folder.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _with_smallest(larger)
        edges = materialize(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", "low"))
            .where("a <> b")
            .distinct()
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
