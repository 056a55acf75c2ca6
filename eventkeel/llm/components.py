"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventkeel.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it reaches.

    Returns (node, component).  Every round takes the smallest label among a
    node's neighbours and then follows that label one step further, so the
    number of rounds grows with the logarithm of the longest chain.  Labels are
    aggregated before the shuffle, which keeps nodes with very many links cheap.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = materialise(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy("a").agg(F.min("component").alias("near")))
        nearest = (labels.join(near, F.col("node") == F.col("a"))
                   .select("node", F.col("component").alias("before"), F.least("component", "near").alias("component")))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = materialise(nearest.join(further, F.col("component") == F.col("via"), "left")
                            .select("node", "before", F.least("component", "beyond").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.filter("component <> before").isEmpty():
            return labels
