"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodostar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``edges`` (columns ``a`` and ``b``).

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, which halves the distance to the smallest node.
    Labels are saved each round, so a lost executor repeats at most one.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        offers = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("offer"))
        nearer = materialize(
            labels.join(offers, F.col("node") == F.col("a")).select(
                "node", F.col("label").alias("before"), F.least("label", "offer").alias("label")
            ),
            "labels",
        )
        if nearer.where("label <> before").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        jump = nearer.select(F.col("node").alias("via"), F.col("label").alias("next"))
        labels = materialize(
            nearer.join(jump, F.col("label") == F.col("via")).select("node", F.col("next").alias("label")), "labels"
        )
