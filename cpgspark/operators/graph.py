"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node repeatedly takes
the smallest label among itself and its neighbours, then jumps to the
label of its label. Each round is a join and an aggregation; the labels
are checkpointed to the shared checkpoint folder every round, so the plan
stays short and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgspark.session import checkpointed


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``node``) with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``; direction is ignored. Returns
    ``node, component``. Rounds continue until no label changes; labels
    only ever decrease, so this always ends.
    """
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = checkpointed(und.where(F.col("src") != F.col("dst")).distinct())
    labels = checkpointed(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:  # ends when a round changes no label
        # smallest label among the node's neighbours
        via = und.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "nl"), "dst")
        best = via.groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl"))
        step = labels.join(best, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        # pointer jumping: take the label of the current label
        jump = checkpointed(step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        ))
        changed = jump.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = jump
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
