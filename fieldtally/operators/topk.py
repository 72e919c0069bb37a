"""Top-k selections.

``top_k`` keeps the k first rows of a total order; Spark plans it as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so no full sort or single-task shuffle happens.

``top_n_per_group`` keeps the n first rows of every group.  It ranks in two
steps so that a hot group (one rep holding a large share of all rows) is not
sorted by one task: rows are first ranked inside salted slices of their
group, only each slice's n best survive, and the final window sorts at most
``salt_buckets * n`` rows per group.  The result is exact because the n best
rows of a group are among the n best of the slice they fall in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows of ``df`` in ``order`` (which must be a total order)."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number a bounded result 1..n in ``order`` (use after ``top_k``)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "position",
    salt_cols: Sequence[str] | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows numbered 1..n inside each group by ``order``; rows beyond n dropped.

    ``order`` must be a total order inside each group.  ``salt_cols`` (by
    default every column not in ``group_cols``) are hashed to spread a group
    over ``salt_buckets`` slices for the first ranking step.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    cols = [c for c in df.columns if c not in group_cols]
    salt_source = list(salt_cols) if salt_cols else cols
    salted = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*[F.col(c) for c in salt_source]), F.lit(salt_buckets))
    )
    in_slice = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(in_slice)).where(F.col("_r") <= n)
    in_group = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.drop("_r", "_slice")
        .withColumn(name, F.row_number().over(in_group).cast("long"))
        .where(F.col(name) <= n)
    )


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    name: str,
) -> DataFrame:
    """Number the rows of each group 1..n in ``order`` without sorting a whole
    group in one task.

    ``bucket`` must be non-decreasing along ``order`` (for example the minute
    of a timestamp that leads the order).  Rows are numbered inside each
    (group, bucket) slice, and the number of rows in the group's earlier
    buckets (a small per-bucket count table) is added.
    """
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    in_slice = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    return (
        staged.join(offsets, [*group_cols, "_bucket"], "inner")
        .withColumn(name, (F.col("_before") + F.row_number().over(in_slice)).cast("long"))
        .drop("_bucket", "_before")
    )
