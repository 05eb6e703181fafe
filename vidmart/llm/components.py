"""Connected components of a graph given as links, by repeated contraction to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmart.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (``a``, ``b``).

    Alternates two steps until the links no longer change: link each node's
    larger neighbours to its smallest neighbour, then each node and its smaller
    neighbours to the smallest of them. Links never outgrow the first ones by more
    than one for each node, and a node with very many neighbours is reduced to a
    minimum before any shuffle.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        links = _star(both, F.col("b") > F.col("a"))
        links = stored(_star(links, F.lit(True)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state


def _star(links: DataFrame, moved) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (those that are ``moved``) to the smallest node around ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    around = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return around.union(own).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
