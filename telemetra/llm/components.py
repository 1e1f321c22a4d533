"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.tables import stage


def _smallest_neighbours(both: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, staged so that the join back may split a large node."""
    return stage(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root) for every node with a link: the smallest node reachable from it.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours below its smallest one, then every node hangs itself and its
    smaller neighbours there. Both keep the components and shorten the paths,
    so the number of rounds grows with the logarithm of the longest path.
    Links may repeat, point either way or join a node to itself; null ends
    are ignored. A node without links to others is not returned.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = stage(edges.where("u != v").distinct())
    before = _summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest_neighbours(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = stage(larger.distinct())
        lows = _smallest_neighbours(larger)
        hung = larger.join(lows, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = stage(hung.unionByName(lows.select("u", F.col("low").alias("v"))).distinct())
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
