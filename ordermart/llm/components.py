"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import staged


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "leader"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, leader) for every node but the smallest of each component.

    ``edges`` links each ``node`` to a smaller ``leader``. Alternating star
    contractions move every link towards its component's smallest node; the
    number of rounds grows with the logarithm of the longest chain. Each round
    is staged in the shared folder, so no lineage builds up.
    """
    edges = staged(edges.select("node", "leader").distinct(), "links")
    mark = _mark(edges)
    while True:
        # Large star: everything above a node links to the smallest of its neighbourhood.
        both = edges.union(edges.select(F.col("leader"), F.col("node"))).toDF("hub", "other")
        least = staged(both.groupBy("hub").agg(F.min("other").alias("low"))
                       .select("hub", F.least("hub", "low").alias("low")), "hub-lows")
        large = (both.join(least, "hub").where(F.col("other") > F.col("hub"))
                 .select(F.col("other").alias("node"), F.col("low").alias("leader")).distinct())
        # Small star: a node and the leaders below it all link to the lowest one.
        lowest = large.groupBy("node").agg(F.min("leader").alias("low"))
        small = (large.join(lowest, "node").where(F.col("leader") > F.col("low"))
                 .select(F.col("leader").alias("node"), F.col("low").alias("leader")))
        edges = staged(small.union(lowest).distinct(), "links")
        last, mark = mark, _mark(edges)
        if mark == last:
            return edges
