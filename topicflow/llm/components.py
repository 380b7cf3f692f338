"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The number
    of rounds grows with the logarithm of the graph's size.  Neighbours meet
    only in minima and joins, never in a list, so a hub of any degree is fine.
    """
    a, b = F.col("a"), F.col("b")
    edges = checkpointed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    # Few links need few tasks, whatever the session's number of shuffle partitions.
    tasks = 1 + edges.count() // 200_000
    before = None
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).coalesce(tasks)
        larger = both.where("b > a").join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where("a <> b").distinct().coalesce(tasks)
        least = larger.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
        edges = checkpointed(
            larger.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where("a <> b")
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
            .coalesce(tasks)
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(a.alias("node"), b.alias("component")).union(
        edges.select(b.alias("node"), b.alias("component")).distinct()
    )
