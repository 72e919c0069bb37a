"""Pairs of items that share a group, without one task per hot group.

Counting pairs of reps that serve the same customer means, for every
customer, pairing the reps that serve it.  A hub customer served by every
rep would put all those pairs into one join task, so the left side of the
self-join is split by a hash of the item into as many slices as the group
needs (``ceil(items / slice_size)``) and the right side is repeated once per
slice.  Every pair is still produced exactly once, and no task pairs more
than ``slice_size`` left items with a group's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(
    df: DataFrame, group: str, item: str, left: str, right: str, slice_size: int = 256
) -> DataFrame:
    """Rows (group, left, right) for every two distinct items of a group with
    left < right.  ``df`` must hold distinct (group, item) rows."""
    members = df.select(group, item).where(F.col(item).isNotNull())
    sizes = members.groupBy(group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(float(slice_size)))).cast("int").alias("_slices")
    )
    sized = members.join(sizes, group, "inner")
    lhs = sized.select(
        group,
        F.col(item).alias(left),
        F.pmod(F.xxhash64(F.col(item)), F.col("_slices")).cast("int").alias("_slice"),
    )
    rhs = sized.select(
        group,
        F.col(item).alias(right),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
    )
    return (
        lhs.join(rhs, [group, "_slice"], "inner")
        .where(F.col(left) < F.col(right))
        .select(group, left, right)
    )
