"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with its own
id; each round a node takes the smallest label among itself and its neighbours, then
jumps to its label's label. Labels only shrink and always name a node of the same
component, so at the fixed point every node carries its component's smallest id.
Jumping halves label chains, so the number of rounds grows with the logarithm of the
component diameter rather than the diameter itself. Each round's labels are
checkpointed to keep the plan (and any recomputation after a lost executor) short.
Labels meet in merge joins: broadcasts would pass them all through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import cut_lineage, discard

C = F.col


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.

    Rounds go on until no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(C("dst").alias("src"), C("src").alias("dst")))
    both = cut_lineage(both.where(C("src") != C("dst")).distinct())
    labels = cut_lineage(nodes.select("node").distinct().withColumn("label", C("node")))
    while True:
        heard = both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "heard").hint("merge"), "dst").select(
            C("src").alias("node"), "heard"
        )
        smallest = (
            labels.select("node", C("label").alias("heard"))
            .unionByName(heard)
            .groupBy("node")
            .agg(F.min("heard").alias("label"))
        )
        hop = smallest.select(C("node").alias("_n"), C("label").alias("_hop"))
        jumped = smallest.join(hop.hint("merge"), smallest["label"] == hop["_n"], "left").select(
            "node", F.least(C("label"), F.coalesce(C("_hop"), C("label"))).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old").hint("merge"), "node").where(C("label") != C("_old"))
        settled = changed.isEmpty()
        discard(labels)
        labels = jumped
        if settled:
            break
    discard(both)
    return labels.select("node", C("label").alias("component"))
