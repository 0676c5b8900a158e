"""Connected components of vendors linked through shared values.

Vendors and values form a bipartite graph (vendor -> (field, value)), so a
value shared by many vendors costs one edge per vendor, never one per vendor
pair. Components are found by minimum-label propagation written as joins and
aggregations: each round a value takes the smallest label of its vendors and
each vendor the smallest label of its values. The labels are checkpointed
every round, which cuts the lineage and lets a lost executor recompute from
the last round instead of from the start. Each round also
jumps every label to its label's label, which halves long chains, so the
number of rounds grows with the logarithm of the longest chain rather than
its length. The loop runs until no label changes, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str, group: list[str]) -> DataFrame:
    """``node, component, component_size`` for nodes in components of two or more nodes.

    ``edges`` holds (node, *group) rows; nodes sharing a group value are linked.
    The component id is the smallest node id in the component.
    """
    edges = edges.select(node, *group).distinct()
    # Values held by a single node cannot link anything.
    shared = edges.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    edges = edges.join(shared, group, "left_semi").checkpoint()

    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        value_labels = edges.join(labels, node).groupBy(*group).agg(F.min("label").alias("_vl"))
        offered = edges.join(value_labels, group).groupBy(node).agg(F.min("_vl").alias("_offer"))
        proposed = labels.join(offered, node, "left").select(
            node,
            F.least("label", F.coalesce("_offer", "label")).alias("_new"),
            F.col("label").alias("_old"),
        )
        # Pointer jumping: a node also takes its label's own label. Labels always
        # name a node of the same component, so this only shortens the chains
        # that plain propagation would walk one hop per round.
        hops = proposed.select(F.col(node).alias("_new"), F.col("_new").alias("_jump"))
        updated = (
            proposed.join(hops, "_new", "left")
            .select(node, F.least("_new", F.coalesce("_jump", "_new")).alias("label"), "_old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        node, F.col("label").alias("component"), "component_size"
    ).where(F.col("component_size") >= 2)
