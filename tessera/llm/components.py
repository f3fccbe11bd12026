"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import persisted


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    The large star moves a node's larger neighbours, the small star the node
    and its smaller neighbours. The smallest neighbour comes from an aggregate
    that Spark combines before the shuffle, and the join back can be split, so
    a node with very many neighbours doesn't hold up one task. It is never a
    broadcast, which Spark would choose by the size of the compressed links.
    """
    if large:
        pairs = links.union(links.select("b", "a")).toDF("a", "b")
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centres = pairs.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("centre")).hint("merge")
    if large:
        moved = pairs.where("b > a").join(centres, "a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    else:
        moved = pairs.join(centres, "a").select(F.col("b").alias("a"), F.col("centre").alias("b")).union(
            centres.select("a", "centre"))
    return moved.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node in ``links`` (a, b).

    Each step is written to the shared folder; the number of steps grows with
    the logarithm of the longest chain.
    """
    links = persisted(links, "links")
    before, now = None, _state(links)
    while now != before:
        links = persisted(_stars(_stars(links, large=True), large=False), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
