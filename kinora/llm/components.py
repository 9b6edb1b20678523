"""Connected components of a link table, with all links kept on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``; the smallest node names it.

    Each round hangs all larger neighbours of a node below its smallest one, then all smaller
    neighbours too, which leaves stars after a few rounds, however long the chains are. Nulls are
    no nodes, and links of a node with itself only name the node.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        upward = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(low, "a").select("a", "b", "low")
        links = stored(
            downward.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", "low")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
