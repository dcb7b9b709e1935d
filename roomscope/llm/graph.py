"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the undirected ``edges`` (``a``, ``b``) with its
    ``component``, the smallest node that it is connected to.

    Each round gives a node the smallest label next to it and then that
    label's own label, so the rounds grow with the logarithm of a chain's
    length.  A round is a minimum per key, which a node with very many
    neighbours doesn't slow down, and is written to the shared folder.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a is not null and b is not null")
    both = reliable_checkpoint(both.toDF("node", "other").distinct())
    labels = reliable_checkpoint(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = reliable_checkpoint(lower.join(jump, "low").select(
            "node", F.least("low", "next").alias("component"), (F.least("low", "next") < F.col("component")).alias("moved")))
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
