"""Connected components of an edge list with DataFrame iterations.

Min-label propagation with pointer jumping: every round each node takes the
smallest label among itself and its neighbours, then jumps to its label's
label.  Labels are structs, so callers can rank node kinds (for example, make
real records win over helper nodes).  Each round's labels are checkpointed
to the shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute one round only.  Iteration stops when no label changes;
it never stops early with a partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``edges`` has columns src and dst of one orderable type; returns
    (node, label) with label the smallest node of the node's component."""
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = (both.groupBy(F.col("src").alias("node"))
              .agg(F.least(F.min("dst"), F.first("src")).alias("label"))).checkpoint()
    while True:
        offered = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), "label")
        merged = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = merged.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = (merged.join(hop, merged.label == hop._n, "left")
                  .select("node", F.least("label", F.coalesce("_l", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
