"""Exact medians from counts of distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_of_counts(counts: DataFrame, key: str, value: str, count: str, name: str) -> DataFrame:
    """Rows (key, name): the median of each key's values, where ``value``
    stands ``count`` times; with an even number, the mean of the middle two.

    Count values on the map side first: the window runs over distinct values.
    """
    upto = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.groupBy(key).agg(F.sum(count).alias("_n"))
    placed = counts.withColumn("_upto", F.sum(count).over(upto)).join(totals, key)

    def at(position):
        return F.max(F.when((F.col("_upto") - F.col(count) < position) & (position <= F.col("_upto")), F.col(value)))

    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return placed.groupBy(key).agg(((at(low) + at(high)) / 2).alias(name))
