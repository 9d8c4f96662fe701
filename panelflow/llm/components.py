"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the ends of ``a``-``b`` edges.

    Edges are first thinned without changing what they connect. Then each round a node takes the smallest label of its neighbours and then that label's own
    label, so the number of rounds grows with the logarithm of the longest path. Labels are
    written to the shared folder after each round.
    """
    ends = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    roots = ends.groupBy("high").agg(F.min("low").alias("root"))
    # a node's other neighbours are as well tied to its smallest one, mostly by the same few edges
    tied = ends.join(roots, "high").filter("low != root").select("low", "root")
    fewer = roots.union(tied).distinct().toDF("a", "b")
    both = stage_table(fewer.union(fewer.select("b", "a")), "edges")
    labels = stage_table(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("before"),
            F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        new = stage_table(lower.join(jump, lower.component == jump.via, "left").select(
            "node", "before", F.least("component", "further").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.filter("component != before").isEmpty():
            return labels
