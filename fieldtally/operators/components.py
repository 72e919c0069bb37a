"""Connected components of a bipartite graph by minimum-label propagation.

Left nodes (customers) start with their own id as label; each round, every
right node (rep) takes the smallest label of its left neighbours and every
left node the smallest label among itself and its right neighbours.  Labels
only decrease, so the loop ends when a round changes nothing; the final label
of a component is its smallest left id.  Each round is two joins and two
grouped minimums over the edge list, and the labels are checkpointed to the
session's shared checkpoint folder so the plan does not grow with the rounds
and a lost executor does not replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.session import checkpoint_root


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (left, component) for every left node with an edge; ``component``
    is the smallest left id of its component."""
    return _propagate(_links(edges, left, right), left, right)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``component_labels`` with the numbers of right and left nodes of each
    component, as component_right and component_left."""
    links = _links(edges, left, right)
    labels = _propagate(links, left, right)
    right_of = links.join(labels, left).select(right, "component").distinct()
    sizes_right = right_of.groupBy("component").agg(F.count(F.lit(1)).alias("component_right"))
    sizes_left = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_left"))
    return (
        labels.join(sizes_right, "component", "left")
        .join(sizes_left, "component", "left")
        .select(left, "component", "component_right", "component_left")
    )


def _links(edges: DataFrame, left: str, right: str) -> DataFrame:
    checkpoint_root(edges.sparkSession)
    links = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    return links.checkpoint()


def _propagate(links: DataFrame, left: str, right: str) -> DataFrame:
    labels = links.select(left).distinct().withColumn("label", F.col(left))
    while True:
        right_labels = links.join(labels, left).groupBy(right).agg(F.min("label").alias("rlabel"))
        offered = links.join(right_labels, right).groupBy(left).agg(F.min("rlabel").alias("offer"))
        updated = (
            labels.join(offered, left, "left")
            .select(
                left,
                F.least("label", F.coalesce("offer", "label")).alias("label"),
                (F.coalesce("offer", "label") < F.col("label")).alias("_changed"),
            )
            .checkpoint()
        )
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
