"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import staged


def _joined_to_least(links: DataFrame) -> DataFrame:
    """Adds ``least``, the smallest neighbour of ``a`` or ``a`` itself, to links (a, b)."""
    return links.join(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest one, then the smaller ones. Both keep components whole and flatten them to
    stars, in a number of rounds that grows with the logarithm of the longest path. Links
    with a null end or from a node to itself say nothing and are left out.
    """
    now = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a <> b").distinct(), "component-links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _joined_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _joined_to_least(larger)
        now = staged(smaller.select("a", F.col("least").alias("b"))
                     .unionByName(smaller.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                     .distinct(), "component-links")
