"""Frequent item sets over baskets, level by level (Apriori).

Baskets are arrays of distinct items sorted in code-point order.  Level k
counts the k-item subsets of each basket restricted to items that are still
frequent, so infrequent items stop producing candidates early.  Subsets are
generated inside the JVM with higher-order array functions, and each level is
one grouped count with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.session import release_with


def _extend(combos: Column, items: Column) -> Column:
    """All (k+1)-subsets that extend each sorted k-subset with a larger item."""
    return F.flatten(
        F.transform(
            combos,
            lambda c: F.transform(
                F.filter(items, lambda x: x > F.element_at(c, -1)),
                lambda x: F.concat(c, F.array(x)),
            ),
        )
    )


def subsets_of_size(items: Column, k: int) -> Column:
    """All k-item subsets of a sorted distinct array, each sorted."""
    combos = F.transform(items, lambda x: F.array(x))
    for _ in range(k - 1):
        combos = _extend(combos, items)
    return combos


def frequent_itemsets(baskets: DataFrame, basket_col: str, min_support: float, max_size: int) -> DataFrame:
    """Item sets of 1..max_size items contained in at least ``min_support`` of
    the baskets: columns items, size, visits, support."""
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, visits bigint, support double")
    frequent_levels = []
    current = baskets.select(F.col(basket_col).alias("basket"))
    for k in range(1, max_size + 1):
        counted = (
            current.select(F.explode(subsets_of_size(F.col("basket"), k)).alias("items"))
            .groupBy("items")
            .agg(F.count(F.lit(1)).alias("visits"))
            .withColumn("support", F.col("visits") / F.lit(float(n)))
            .where(F.col("support") >= F.lit(min_support))
            .withColumn("size", F.lit(k))
        ).cache()
        if counted.isEmpty():
            counted.unpersist()
            break
        frequent_levels.append(counted)
        if k < max_size:
            # Items of frequent sets: at most (mean basket size / min_support)
            # of them, a bound that does not grow with the number of baskets.
            keep = sorted(r[0] for r in counted.select(F.explode("items")).distinct().collect())
            allowed = F.array(*[F.lit(x) for x in keep]) if keep else F.array().cast("array<string>")
            current = current.select(F.array_intersect("basket", allowed).alias("basket")).where(
                F.size("basket") > k
            )
    if not frequent_levels:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, visits bigint, support double")
    out = frequent_levels[0]
    for level in frequent_levels[1:]:
        out = out.unionByName(level)
    return release_with(out.select("items", F.col("size").cast("int"), "visits", "support"), *frequent_levels)
