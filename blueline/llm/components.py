"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``a``, ``b``) to the smallest node it reaches.

    Returns ``node`` and ``root``, one row per node that is not itself a root.
    Two alternating steps link every node to the smallest of its neighbours
    until the graph is a set of stars.  Each step groups with map-side
    combining and joins on the node, so a hub's edges never meet in one task
    beyond what a skew join can split; the number of rounds grows with the
    logarithm of the longest path.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, before = stored(pairs.distinct()), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("root", "node"))
        least = stored(both.groupBy("node").agg(F.min("root").alias("low")))
        larger = (stars.select(F.col("root").alias("at"), F.col("node").alias("other"))
                  .join(least.withColumnRenamed("node", "at"), "at")
                  .select(F.col("other").alias("node"), F.least("low", "at").alias("root")))
        stars = stored(larger.where("node <> root").distinct())
        down = stored(stars.groupBy("node").agg(F.min("root").alias("low")))
        smaller = stars.join(down, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = stored(smaller.union(down).where("node <> root").distinct())
