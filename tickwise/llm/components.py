"""Connected components of a graph whose links don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards(links: DataFrame, grouped: str, other: str) -> DataFrame:
    """``links`` with ``least``, the smallest ``other`` of each ``grouped``."""
    return links.join(links.groupBy(grouped).agg(F.min(other).alias("least")), grouped)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links (a, b)``; the component is its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until all links point to their component's smallest node.
    That takes a number of rounds that grows with the logarithm of the longest chain.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = saved(ordered)
    before, now = None, _state(current)
    while now != before:
        both = current.union(current.select("b", "a")).toDF("a", "b")
        large = _towards(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        near = _towards(large, "a", "b")
        small = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = saved(small.union(near.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, _state(current)
    tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
