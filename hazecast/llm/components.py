"""Connected components of links, found by star contractions on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; component is the smallest node reachable.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Each pass hangs a node's larger
    neighbours, then its smaller ones, under the smallest neighbour. The number of links never
    grows, and the passes needed grow with the logarithm of the longest chain. A node with very many links
    is met by a minimum per node, which combines before its shuffle, and by a join whose
    crowded partitions Spark can split.
    """
    edges = settled(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .filter("high != low")
        .distinct()
    )
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges)
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (
            both.filter("other > node")
            .join(lowest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = settled(small.union(roots).filter("high != low").distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    """Count and checksum of distinct links: equal only if a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
