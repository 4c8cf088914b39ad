"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")) \
        .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``a, b``: for every linked node but the smallest of its group, that smallest node.

    ``links`` holds pairs ``a, b`` of different ids.  Neighbourhoods are only ever
    reduced to their minimum, so a node linked to a third of all others is summed
    up in every task before the shuffle.  Each round is written to the shared
    folder; the rounds grow with the logarithm of the longest chain.
    """
    now = written(links.select("a", "b"), "links")
    mark = None
    while True:
        now = written(_small_star(_large_star(now)), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark:
            return now
        mark = seen
