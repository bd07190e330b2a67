"""Joins that measure a side first, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.session import stored

#: The most that a join sends to every executor; beyond, both sides are shuffled.
BROADCAST_BYTES = 32 << 20


def measured(narrow: DataFrame, row_bytes: int = 64) -> DataFrame:
    """A stored table, marked for broadcast only if its counted rows, of about `row_bytes` each, are few."""
    return F.broadcast(narrow) if narrow.count() * row_bytes <= BROADCAST_BYTES else narrow


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest reachable node.

    Labels start as the smallest neighbour; each round takes the smallest label
    among the neighbours and the label of the own label's node, which halves
    chains. No group is gathered: labels meet in partial minima.
    """
    both = stored(spark, edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(spark, both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node) \
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = labels.join(above, "component").join(near, "node") \
            .select("node", F.least("above", "near", "component").alias("component"),
                    (F.least("above", "near") < F.col("component")).alias("changed"))
        new = stored(spark, new, "labels")
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels
