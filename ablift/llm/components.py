"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ablift.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) for every ``id`` that links (``a``, ``b``) name.

    Each round hangs the larger neighbours of a node, and then the smaller ones,
    on its smallest neighbour.  Links turn into stars in a few rounds, and no node's
    neighbours are ever gathered in one place.
    """

    def large_star(links: DataFrame) -> DataFrame:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()

    def small_star(links: DataFrame) -> DataFrame:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(least.select("a", "m")).distinct()

    links, seen = stored(links.where("a != b").distinct(), "links"), None
    while True:
        links = stored(small_star(large_star(links)), "stars")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
