"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root for every node of ``edges`` (a, b); root is the smallest node it reaches.

    Large-star and small-star steps in turn: each node's larger, then smaller,
    neighbours are linked to the smallest one, which ends in stars after a few
    rounds.  Minima are aggregated before they are joined, so a node with very
    many neighbours is no burden.  Each round is cut off by a checkpoint.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if larger:
            moved = moved.where("a > b")
            own = least.where("a > least")
        else:
            own = least
        return moved.unionAll(own.select("a", F.col("least").alias("b"))).where("a > b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        links = star(star(links, True), False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
