"""Connected components of a bipartite graph, as iterated DataFrame joins.

The graph is an edge list between "left" nodes (for instance UEIs or
people) and "right" nodes (names or awards). Every left node carries a
label, starting as its own id; each round a right node takes the smallest
label of its left neighbours, each left node the smallest label of its
right neighbours, and then labels jump to their label's label. Labels only
fall and stay inside the component, so the fixed point gives each node the
smallest left id of its component in O(log diameter)-ish rounds.

Each round is a pair of grouped aggregations (combined map-side, so a
node with a huge degree costs one partial row per task) and the label
table is checkpointed to the session's checkpoint folder every round,
so the lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.sources.storage import shared_dir

#: Edges that one task handles.
EDGES = 200_000


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label both sides of ``edges`` (columns ``left``, ``right``, no nulls)
    with the smallest ``left`` id of their connected component.

    Returns ``(left_labels, right_labels)`` with columns ``(node, label)``.
    A left node without edges does not appear; callers add isolated nodes.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    e = e.checkpoint(eager=True)
    # A small graph takes few tasks, however many partitions the session shuffles into.
    tasks = e.count() // EDGES + 1
    e = e.coalesce(tasks)
    labels = e.select(F.col("l").alias("node"), F.col("l").alias("label")).distinct()
    seen = None
    while True:
        met = e.join(labels, e["l"] == labels["node"]).coalesce(tasks)
        right_labels = met.groupBy("r").agg(F.min("label").alias("label")).coalesce(tasks)
        met = e.join(right_labels, "r").coalesce(tasks)
        new = met.groupBy(F.col("l").alias("node")).agg(F.min("label").alias("label")).coalesce(tasks)
        # Pointer jumping: a label's own label is in the same component and no larger.
        hop = new.alias("a").join(new.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        )
        labels = hop.coalesce(tasks).checkpoint(eager=True)
        # Labels only fall, so the rounds end; equal hash sums mean that none fell.
        mark = F.xxhash64("node", "label")
        state = labels.agg(F.bit_xor(mark), F.sum(F.pmod(mark, F.lit(1 << 31)))).first()
        if state == seen:
            break
        seen = state
    right_labels = e.join(labels, e["l"] == labels["node"]).groupBy(F.col("r").alias("node")).agg(
        F.min("label").alias("label")
    )
    return labels, right_labels
