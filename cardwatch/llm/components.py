"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (a, b): columns node and component.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    its smallest neighbour, until all links point at their component's smallest
    node.  A node with many links hands them on pair by pair, so the work of a
    round grows with the number of links alone.
    """
    links = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        hung = staged(
            small.select("a", F.col("m").alias("b")).union(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(),
            "links",
        )
        if hung.exceptAll(links).isEmpty() and links.exceptAll(hung).isEmpty():
            break
        links = hung
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
