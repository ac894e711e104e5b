"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """`node` and `label` for all nodes of `links` (`a`, `b`); nodes have one label if links connect them.

    Each pass merges every node into its first neighbour in a random order and keeps the links between what is left.
    That halves the nodes or more, so the passes grow with the logarithm of the longest chain.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda node, turn=turn: F.struct(F.xxhash64(node, F.lit(turn)), F.col(node))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)), F.col("b").alias("node"))).alias("first"))
        first = stored(first.select(F.col("a").alias("from"), F.when(F.col("first") < rank("a"), F.col("first.node")).otherwise(F.col("a")).alias("to")))
        labels = stored(labels.join(first, labels["label"] == first["from"], "left").select("node", F.coalesce("to", "label").alias("label")))
        ends = [first.select(F.col("from").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b")
        links = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a <> b").distinct())
    return labels
