"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, whole numbers).

    A component is named by its least node. Each turn links the neighbours of a
    node to the least among them, first upwards and then downwards, until every
    node points at its component. Turns grow with the logarithm of the longest
    chain. A node without other links appears when it is linked to itself.
    """
    nodes = stage(links.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    pairs = nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stage(least.select("a", F.col("low").alias("b")).union(down).distinct(), "links")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    everyone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = everyone.join(pairs.withColumnRenamed("a", "node"), "node", "left")
    return found.select("node", F.coalesce("b", "node").alias("component"))
