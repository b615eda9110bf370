"""Connected components by iterative min-label propagation with shortcutting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    Links within a group form a star instead of all pairs, so a group of k
    nodes gives k-1 edges and the same connectivity.
    """
    pairs = memberships.select(group, node).distinct()
    hubs = pairs.groupBy(group).agg(F.min(node).alias("_hub"))
    return (pairs.join(hubs, group)
            .where(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
            .distinct())


def connected_components(nodes: DataFrame, edges: DataFrame,
                         materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label each node (column ``node``) with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``. Every round (1) hooks: for each
    edge whose ends carry different labels, the larger label (a root) adopts
    the smaller one; (2) shortcuts: each node takes its label's label. Labels
    only decrease and always name a node of the same component, and the
    smallest node keeps its own label, so when no label changes every node
    carries its component's minimum. Hooking plus pointer jumping needs a
    number of rounds logarithmic in the component diameter, not linear. Rounds
    go on until no label changes, so labels are always final.

    ``materialize`` (a checkpoint) stores each round's labels, which cuts the
    lineage so a lost executor never recomputes earlier rounds; the round's
    change count is a scan of that stored result. The edges are stored once
    up front, so rounds never recompute them from their source.
    """
    edges = materialize(edges)
    first_hop = (edges.select(F.col("src").alias("node"), F.col("dst").alias("other"))
                 .unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("other")))
                 .groupBy("node").agg(F.min("other").alias("nearest")))
    labels = (nodes.select("node").distinct().join(first_hop, "node", "left")
              .select("node", F.least("node", F.coalesce("nearest", "node")).alias("label")))
    labels = materialize(labels)
    while True:
        ls = labels.select(F.col("node").alias("src"), F.col("label").alias("ls"))
        ld = labels.select(F.col("node").alias("dst"), F.col("label").alias("ld"))
        ends = edges.join(ls, "src").join(ld, "dst").where(F.col("ls") != F.col("ld"))
        low = F.least("ls", "ld")
        hooks = (ends.select(F.greatest("ls", "ld").alias("label"), low.alias("hooked"))
                 .groupBy("label").agg(F.min("hooked").alias("hooked")))
        hooked = (labels.join(hooks, "label", "left")
                  .select("node", F.col("label").alias("old"),
                          F.coalesce("hooked", "label").alias("label")))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (hooked.join(parent, "label", "left")
                  .select("node", "old", F.least("label", F.coalesce("grand", "label")).alias("label")))
        jumped = materialize(jumped)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels
