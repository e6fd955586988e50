"""Connected components of a link table by alternating stars.

Each round hangs every node's neighbours on the smallest node it knows, first
those above the node, then those below.  Chains shrink by a factor each round, so
the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: bigint) to one row (node, root) for each linked node; root is its smallest reachable node.

    Nulls and links of a node to itself are ignored, repeated links count once.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before and now[0]:
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
        up = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(least, "high").select(F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("root").alias("low"))
        moved = up.groupBy("high").agg(F.min("low").alias("low"))
        edges = written(down.unionByName(moved).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
