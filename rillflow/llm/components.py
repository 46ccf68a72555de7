"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import checkpointed, join_spread


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``); a component is its smallest node.

    Each round points the larger neighbours of a node at its smallest one, then
    the smaller neighbours likewise, until nothing changes. Links are
    replaced, never multiplied, and long chains halve each round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # the smallest node of a large group has most of its links
        large = (join_spread(both.where("b > a"), least, "a", "b")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        links = checkpointed(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = state
