"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two rewritings that keep the components and shorten the paths:
    every node hands its larger neighbours to its smallest one, then its smaller
    ones.  Both are grouped minimums and a join; the number of rounds grows with
    the logarithm of the number of nodes, and a hub's links stay spread over tasks.
    """
    edges = saved(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct(), "links")
    state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least(F.min("high"), F.first("low")).alias("least"))
        large = both.where("high > low").join(least, "low").select(F.col("least").alias("low"), "high")
        large = large.where("low < high").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        small = (small.select(F.col("least").alias("low"), "high")
                 .unionByName(small.select(F.col("least").alias("low"), F.col("low").alias("high")))
                 .where("low < high").distinct())
        after = saved(small, "links")
        now = after.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == state:  # stars only: the rewriting changes nothing more
            roots = after.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
            return after.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
        edges, state = after, now
