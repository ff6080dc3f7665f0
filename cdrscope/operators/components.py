"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for links a, b of any one ordered type.

    Every node takes the smallest label among its neighbours and then that
    label's own label, which halves distances, until nothing changes.
    """
    ends = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(ends.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")))
    while True:
        near = ends.join(labels, ends["b"] == labels["node"]).groupBy("a").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", "component", F.least("component", "near").alias("lower"))
        root = labels.select(F.col("node").alias("lower"), F.col("component").alias("root"))
        moved = cut_lineage(lower.join(root, "lower").select(
            "node", F.col("component").alias("old"), F.col("root").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
