"""Connected components of a large, sparse set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canalcast.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each pass gives a node the smallest label among its neighbours and then the label
    of that label, so labels cross long chains quickly. Labels are checkpointed, which
    keeps the plan short and survives the loss of an executor. No links give no rows.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        named = labels.select(F.col("node").alias("b"), F.col("label").alias("seen"))
        nearest = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        nearer = labels.join(nearest, "node").select("node", "label", F.least("label", "seen").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        moved = nearer.join(onward, "next", "left").select(
            "node", "label", F.least("next", "jump").alias("next")
        ).checkpoint()
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("next != label").isEmpty():
            return labels.withColumnRenamed("label", "component")
