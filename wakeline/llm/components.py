"""Connected components of a large graph, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the smallest node names a component.

    Rounds alternate two moves that keep components whole: every node ties
    its larger neighbours, then its smaller ones, to the smallest neighbour.
    Paths shrink by a constant factor each round until all nodes hang from
    their component's smallest one.  No node's neighbours are ever gathered in one
    row; self-links and repeated links don't matter.
    """
    def smallest(links: DataFrame) -> DataFrame:
        """(u, v, m): m is the smallest of u and its neighbours v."""
        low = links.groupBy("u").agg(F.min("v").alias("m"))
        return links.join(low, "u").withColumn("m", F.least("u", "m"))

    down = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                down.select("v", "v").distinct())
        before = state
        both = down.union(down.select("v", "u"))
        large = smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        near = smallest(large.distinct())
        small = near.select("u", F.col("m").alias("v")).union(near.select("v", "m"))
        down = stored(small.filter("u != v").distinct(), "links")
