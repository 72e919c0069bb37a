"""Running totals and ranks over a global order, computed in parallel.

A window with an ``ORDER BY`` but no ``PARTITION BY`` runs in one task, which
does not scale.  Here the order is cut into ranges of the primary column (cut
points from ``percentile_approx``, a bounded list), each range is ordered by
its own window, and the totals of all earlier ranges (one row per range, a
bounded table that is broadcast) are added to each row.  Rows equal in the
primary column always share a range, so ranks and ``RANGE`` frames that
include peers stay exact.  NULLs of the primary column form the last range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.topk import number_within_groups


def _cut_points(df: DataFrame, primary: str, ranges: int) -> list[float]:
    """Up to ``ranges - 1`` increasing cut points of ``primary`` (as doubles)."""
    if ranges <= 1:
        return []
    fractions = [i / ranges for i in range(1, ranges)]
    accuracy = max(10000, 4 * ranges)
    row = df.agg(
        F.percentile_approx(F.col(primary).cast("double"), fractions, accuracy).alias("p")
    ).first()
    points = row["p"] if row and row["p"] else []
    return sorted({float(v) for v in points if v is not None and v == v})


def _default_ranges(df: DataFrame) -> int:
    """Twice the shuffle partitions: as many ranges as the cluster is sized for."""
    return max(8, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _range_index(df: DataFrame, primary: str, descending: bool, points: list[float]) -> DataFrame:
    """Add ``_range``: the index of the primary value's range in the order
    (binary search over the cut points, in the JVM); NULLs come last."""
    from pyspark.ml.feature import Bucketizer

    n = len(points) + 1
    if not points:
        return df.withColumn("_range", F.when(F.col(primary).isNull(), F.lit(1)).otherwise(F.lit(0)))
    splits = [float("-inf"), *points, float("inf")]
    staged = df.withColumn("_key", F.col(primary).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep").transform(staged)
    index = F.col("_bucket").cast("int")
    if descending:
        index = F.lit(n - 1) - index
    return bucketed.withColumn(
        "_range", F.when(F.col(primary).isNull(), F.lit(n)).otherwise(index)
    ).drop("_key", "_bucket")


def number_by_ranges(df: DataFrame, group_cols: Sequence[str], order: str, name: str) -> DataFrame:
    """Number the rows of each group 1..n by the number column ``order``,
    whose values are distinct within a group.  Groups of any size are split
    into ranges."""
    points = _cut_points(df, order, _default_ranges(df))
    staged = _range_index(df, order, False, points)
    return number_within_groups(staged, group_cols, F.col("_range"), [F.col(order)], name).drop("_range")


def prefix_over_order(
    df: DataFrame,
    primary: str,
    descending: bool,
    tiebreak: Sequence[Column] = (),
    sums: dict[str, Column] | None = None,
    peer_maxes: dict[str, Column] | None = None,
    rank_name: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add running columns over the order (``primary``, then ``tiebreak``).

    ``sums``: name -> column; the running sum up to and including the row.
    ``peer_maxes``: name -> column; the running maximum over all rows whose
    primary value comes before or equals the row's (peers included).
    ``rank_name``: 1 + number of rows whose primary value comes strictly
    before (shared ranks for ties, gaps after them).
    """
    sums = dict(sums or {})
    peer_maxes = dict(peer_maxes or {})
    ranges = ranges or _default_ranges(df)
    points = _cut_points(df.where(F.col(primary).isNotNull()), primary, ranges)
    p = F.col(primary)
    staged = _range_index(df, primary, descending, points)
    for name, col in sums.items():
        staged = staged.withColumn(f"_s_{name}", col)
    for name, col in peer_maxes.items():
        staged = staged.withColumn(f"_m_{name}", col)

    primary_order = p.desc_nulls_last() if descending else p.asc_nulls_last()
    full_order = [primary_order, *tiebreak]
    in_range_rows = (
        Window.partitionBy("_range").orderBy(*full_order).rowsBetween(Window.unboundedPreceding, 0)
    )
    in_range_peers = Window.partitionBy("_range").orderBy(primary_order)

    per_range_aggs = [F.count(F.lit(1)).alias("_n")]
    per_range_aggs += [F.sum(f"_s_{n}").alias(f"_rs_{n}") for n in sums]
    per_range_aggs += [F.max(f"_m_{n}").alias(f"_rm_{n}") for n in peer_maxes]
    per_range = staged.groupBy("_range").agg(*per_range_aggs)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_n"),
        *[F.sum(f"_rs_{n}").over(earlier).alias(f"_before_s_{n}") for n in sums],
        *[F.max(f"_rm_{n}").over(earlier).alias(f"_before_m_{n}") for n in peer_maxes],
    )
    out = staged.join(F.broadcast(offsets), "_range", "inner")
    for n in sums:
        running = F.sum(f"_s_{n}").over(in_range_rows)
        out = out.withColumn(n, F.coalesce(F.col(f"_before_s_{n}"), F.lit(0)) + running)
    for n in peer_maxes:
        running = F.max(f"_m_{n}").over(in_range_peers)
        out = out.withColumn(n, F.greatest(F.col(f"_before_m_{n}"), running))
    if rank_name:
        out = out.withColumn(rank_name, (F.col("_before_n") + F.rank().over(in_range_peers)).cast("long"))
    drop = ["_range", "_before_n"]
    drop += [f"_s_{n}" for n in sums] + [f"_before_s_{n}" for n in sums]
    drop += [f"_m_{n}" for n in peer_maxes] + [f"_before_m_{n}" for n in peer_maxes]
    return out.drop(*drop)
