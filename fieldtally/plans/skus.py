"""Product analytics: ABC classes, unit prices, name variants, returns,
reach, pairs bought together, frequent sets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.canonical import canonical_name
from fieldtally.operators.itemsets import frequent_itemsets, subsets_of_size
from fieldtally.operators.prefix import prefix_over_order
from fieldtally.operators.topk import top_k
from fieldtally.operators.visits import VISIT_KEY
from fieldtally.functions import with_visit_times
from fieldtally.session import release_with
from fieldtally.sources import load_entries

SKU = "SKU_NAME"


def sku_abc_classes(entries: DataFrame) -> DataFrame:
    """ABC classes by cumulative share of value: A up to 80 %, B up to 95 %, C
    the rest; the SKU that crosses a threshold stays in the higher class."""
    values = (
        entries.where(F.col(SKU).isNotNull() & F.col("TOTAL_VALUE_SOLD").isNotNull())
        .groupBy(SKU)
        .agg(F.sum("TOTAL_VALUE_SOLD").alias("value"))
    )
    total = values.agg(F.sum("value")).first()[0]
    running = prefix_over_order(
        values, "value", True, tiebreak=[F.col(SKU).asc_nulls_last()], sums={"_upto": F.col("value")}
    )
    t = F.lit(total).cast("double")
    before = F.try_divide(F.col("_upto") - F.col("value"), t)
    return running.select(
        SKU,
        "value",
        F.try_divide(F.col("_upto"), t).alias("cumulative_share"),
        F.when(before < 0.80, "A").when(before < 0.95, "B").otherwise("C").alias("class"),
    )


def sku_price_stats(entries: DataFrame) -> DataFrame:
    """Unit price minimum, exact median, maximum and mean per SKU over sold lines.

    The median is found from counts per distinct price: prices are counted
    per SKU first (a map-side combined aggregate), and the window that finds
    the middle position runs over distinct prices, not over lines.
    """
    sold = entries.where(
        F.col(SKU).isNotNull() & (F.col("UNIT_SOLD") > 0) & (F.col("TOTAL_VALUE_SOLD") > 0)
    ).select(SKU, (F.col("TOTAL_VALUE_SOLD") / F.col("UNIT_SOLD")).alias("price"))
    stats = sold.groupBy(SKU).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )
    counts = sold.groupBy(SKU, "price").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy(SKU).orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    positioned = counts.withColumn("_cum", F.sum("c").over(upto)).join(stats.select(SKU, "lines"), SKU)
    lo_pos = F.floor((F.col("lines") + 1) / 2)
    hi_pos = F.floor(F.col("lines") / 2) + 1

    def holds(pos):
        return (F.col("_cum") - F.col("c") < pos) & (pos <= F.col("_cum"))

    middle = positioned.groupBy(SKU).agg(
        F.max(F.when(holds(lo_pos), F.col("price"))).alias("_lo"),
        F.max(F.when(holds(hi_pos), F.col("price"))).alias("_hi"),
    )
    return stats.join(middle, SKU).select(
        SKU,
        "lines",
        "min_price",
        ((F.col("_lo") + F.col("_hi")) / 2).alias("median_price"),
        "max_price",
        "mean_price",
    )


def _name_table(entries: DataFrame) -> DataFrame:
    """Distinct exact SKU names with their rows, value and canonical form."""
    names = (
        entries.where(F.col(SKU).isNotNull())
        .groupBy(SKU)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("TOTAL_VALUE_SOLD").alias("value"))
    )
    return names.withColumn("canonical", canonical_name(SKU))


def sku_name_variants(entries: DataFrame) -> DataFrame:
    """Canonical product names written in two or more exact spellings."""
    by_canonical = _name_table(entries).groupBy("canonical").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list(SKU)).alias("variants"),
        F.sum("rows").alias("rows"),
    )
    return by_canonical.where(F.col("spellings") >= 2).select("canonical", "spellings", "variants", "rows")


def top_skus_by_value_canonical(entries: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by value after merging spellings of the same product.

    Values are summed per exact name first, so only the distinct names are
    canonicalized and the entry rows are never joined."""
    merged = _name_table(entries).groupBy("canonical").agg(F.sum("value").alias("value"))
    return top_k(merged, [F.col("value").desc_nulls_last(), F.col("canonical").asc_nulls_last()], k)


def returns_by_sku(entries: DataFrame) -> DataFrame:
    """Per SKU with returns: returned entries, units and value, and return rate."""
    rows = entries.where(F.col(SKU).isNotNull())
    is_return = (F.col("UNIT_SOLD") < 0) | (F.col("TOTAL_VALUE_SOLD") < 0)
    per_sku = rows.groupBy(SKU).agg(
        F.count(F.when(is_return, F.lit(1))).alias("return_entries"),
        (F.lit(0.0) - F.coalesce(F.sum(F.when(F.col("UNIT_SOLD") < 0, F.col("UNIT_SOLD"))), F.lit(0.0))).alias(
            "returned_units"
        ),
        (
            F.lit(0.0)
            - F.coalesce(F.sum(F.when(F.col("TOTAL_VALUE_SOLD") < 0, F.col("TOTAL_VALUE_SOLD"))), F.lit(0.0))
        ).alias("returned_value"),
        F.count(F.lit(1)).alias("_all"),
    )
    return per_sku.where(F.col("return_entries") > 0).select(
        SKU,
        "return_entries",
        "returned_units",
        "returned_value",
        (F.col("return_entries") / F.col("_all")).alias("return_rate"),
    )


def sku_rep_penetration(entries: DataFrame) -> DataFrame:
    """Selling reps and buying customers each SKU reaches, as counts and shares."""
    selling = entries.where((F.col("TOTAL_VALUE_SOLD") > 0) & F.col(SKU).isNotNull())
    overall = selling.agg(
        F.count_distinct("SALES_REP_ID").alias("r"), F.count_distinct("CUSTOMER_ID").alias("c")
    ).first()
    per_sku = selling.groupBy(SKU).agg(
        F.count_distinct("SALES_REP_ID").alias("reps"),
        F.count_distinct("CUSTOMER_ID").alias("customers"),
    )
    return per_sku.select(
        SKU,
        "reps",
        "customers",
        F.try_divide(F.col("reps").cast("double"), F.lit(overall["r"]).cast("double")).alias("rep_share"),
        F.try_divide(F.col("customers").cast("double"), F.lit(overall["c"]).cast("double")).alias(
            "customer_share"
        ),
    )


def visit_baskets(entries: DataFrame) -> DataFrame:
    """Per visit, the sorted distinct SKUs of its lines with a positive value.

    Lines are made distinct per (visit, SKU) before collecting, so a basket
    never holds more items than there are products.
    """
    timed = with_visit_times(
        entries.where(
            F.col("CHECKIN_TIME").isNotNull() & F.col(SKU).isNotNull() & (F.col("TOTAL_VALUE_SOLD") > 0)
        )
    )
    items = timed.select(*VISIT_KEY, SKU).distinct()
    return items.groupBy(*VISIT_KEY).agg(F.array_sort(F.collect_list(SKU)).alias("basket"))


def sku_pair_counts(entries: DataFrame) -> DataFrame:
    """Visits in which two SKUs were sold together, with each SKU's visits."""
    baskets = visit_baskets(entries).cache()
    singles = baskets.select(F.explode("basket").alias(SKU)).groupBy(SKU).agg(
        F.count(F.lit(1)).alias("visits")
    )
    pairs = (
        baskets.where(F.size("basket") >= 2)
        .select(F.explode(subsets_of_size(F.col("basket"), 2)).alias("p"))
        .groupBy(F.col("p")[0].alias("sku_a"), F.col("p")[1].alias("sku_b"))
        .agg(F.count(F.lit(1)).alias("visits_together"))
    )
    a = singles.select(F.col(SKU).alias("sku_a"), F.col("visits").alias("visits_a"))
    b = singles.select(F.col(SKU).alias("sku_b"), F.col("visits").alias("visits_b"))
    together = pairs.join(a, "sku_a").join(b, "sku_b")
    return release_with(together.select("sku_a", "sku_b", "visits_together", "visits_a", "visits_b"), baskets)


def frequent_sku_sets(entries: DataFrame, min_support: float = 0.001, max_size: int = 3) -> DataFrame:
    """Sets of 1..max_size SKUs bought together in at least ``min_support`` of
    the buying visits."""
    baskets = visit_baskets(entries).select("basket").cache()
    return release_with(frequent_itemsets(baskets, "basket", min_support, max_size), baskets)


def sku_association_rules(
    entries: DataFrame, min_support: float = 0.001, max_size: int = 3, min_confidence: float = 0.2
) -> DataFrame:
    """Rules X -> y from frequent SKU sets, with support, confidence and lift."""
    baskets = visit_baskets(entries).select("basket").cache()
    n = baskets.count()
    sets = frequent_itemsets(baskets, "basket", min_support, max_size)
    rules = sets.where(F.col("size") >= 2).select(
        "items", F.col("visits").alias("s_visits"), F.explode("items").alias("consequent")
    )
    rules = rules.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    lhs = sets.select(F.col("items").alias("antecedent"), F.col("visits").alias("x_visits"))
    rhs = sets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("visits").alias("y_visits")
    )
    confidence = F.col("s_visits") / F.col("x_visits")
    found = (
        rules.join(lhs, "antecedent")
        .join(rhs, "consequent")
        .select(
            "antecedent",
            "consequent",
            (F.col("s_visits") / F.lit(float(max(n, 1)))).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("y_visits") / F.lit(float(max(n, 1))))).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )
    return release_with(found, sets, baskets)


def sku_price_by_rep(entries: DataFrame) -> DataFrame:
    """Each rep's mean unit price of each SKU next to the SKU's median price,
    to spot discounting or typing errors by rep.  The median is the exact
    one of ``sku_price_stats``."""
    sold = entries.where(
        F.col(SKU).isNotNull()
        & F.col("SALES_REP_ID").isNotNull()
        & (F.col("UNIT_SOLD") > 0)
        & (F.col("TOTAL_VALUE_SOLD") > 0)
    ).select(SKU, "SALES_REP_ID", (F.col("TOTAL_VALUE_SOLD") / F.col("UNIT_SOLD")).alias("price"))
    per_rep = sold.groupBy(SKU, "SALES_REP_ID").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("price").alias("mean_price")
    )
    medians = sku_price_stats(entries).select(SKU, F.col("median_price").alias("sku_median_price"))
    return per_rep.join(medians, SKU).select(
        SKU,
        "SALES_REP_ID",
        "lines",
        "mean_price",
        "sku_median_price",
        (F.col("mean_price") / F.col("sku_median_price")).alias("price_ratio"),
    )


def sku_price_by_rep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_price_by_rep(load_entries(spark, base_dir))


def sku_abc_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_abc_classes(load_entries(spark, base_dir))


def sku_price_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_price_stats(load_entries(spark, base_dir))


def sku_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_name_variants(load_entries(spark, base_dir))


def top_skus_by_value_canonical_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_skus_by_value_canonical(load_entries(spark, base_dir))


def returns_by_sku_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns_by_sku(load_entries(spark, base_dir))


def sku_rep_penetration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_rep_penetration(load_entries(spark, base_dir))


def sku_pair_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_pair_counts(load_entries(spark, base_dir))


def frequent_sku_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_sku_sets(load_entries(spark, base_dir))


def sku_association_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_association_rules(load_entries(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``field_entries``.
SKU_ABC_CLASSES_SQL = """
WITH v AS (SELECT SKU_NAME, SUM(TOTAL_VALUE_SOLD) AS value FROM field_entries
           WHERE SKU_NAME IS NOT NULL AND TOTAL_VALUE_SOLD IS NOT NULL GROUP BY 1),
r AS (SELECT *, SUM(value) OVER (ORDER BY value DESC, SKU_NAME ROWS UNBOUNDED PRECEDING) AS upto,
             SUM(value) OVER () AS total FROM v)
SELECT SKU_NAME, value, upto / total AS cumulative_share,
       CASE WHEN (upto - value) / total < 0.80 THEN 'A' WHEN (upto - value) / total < 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
"""

SKU_PRICE_STATS_SQL = """
SELECT SKU_NAME, COUNT(*) AS lines, MIN(p) AS min_price, MEDIAN(p) AS median_price, MAX(p) AS max_price,
       AVG(p) AS mean_price
FROM (SELECT SKU_NAME, TOTAL_VALUE_SOLD / UNIT_SOLD AS p FROM field_entries
      WHERE SKU_NAME IS NOT NULL AND UNIT_SOLD > 0 AND TOTAL_VALUE_SOLD > 0)
GROUP BY 1
"""

RETURNS_BY_SKU_SQL = """
SELECT SKU_NAME, COUNT(*) FILTER (WHERE UNIT_SOLD < 0 OR TOTAL_VALUE_SOLD < 0) AS return_entries,
       0.0 - COALESCE(SUM(UNIT_SOLD) FILTER (WHERE UNIT_SOLD < 0), 0) AS returned_units,
       0.0 - COALESCE(SUM(TOTAL_VALUE_SOLD) FILTER (WHERE TOTAL_VALUE_SOLD < 0), 0) AS returned_value,
       COUNT(*) FILTER (WHERE UNIT_SOLD < 0 OR TOTAL_VALUE_SOLD < 0) / COUNT(*) AS return_rate
FROM field_entries WHERE SKU_NAME IS NOT NULL GROUP BY 1
HAVING COUNT(*) FILTER (WHERE UNIT_SOLD < 0 OR TOTAL_VALUE_SOLD < 0) > 0
"""

SKU_REP_PENETRATION_SQL = """
WITH s AS (SELECT * FROM field_entries WHERE TOTAL_VALUE_SOLD > 0 AND SKU_NAME IS NOT NULL),
o AS (SELECT COUNT(DISTINCT SALES_REP_ID) AS r, COUNT(DISTINCT CUSTOMER_ID) AS c FROM s)
SELECT SKU_NAME, COUNT(DISTINCT SALES_REP_ID) AS reps, COUNT(DISTINCT CUSTOMER_ID) AS customers,
       COUNT(DISTINCT SALES_REP_ID) / (SELECT r FROM o) AS rep_share,
       COUNT(DISTINCT CUSTOMER_ID) / (SELECT c FROM o) AS customer_share
FROM s GROUP BY 1
"""

_BASKETS = """
baskets AS (
  SELECT list_sort(list_distinct(list(SKU_NAME))) AS basket
  FROM (SELECT *, strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS tin,
               strptime(CHECKOUT_TIME, '%m/%d/%Y %H:%M') AS tout FROM field_entries
        WHERE CHECKIN_TIME IS NOT NULL AND SKU_NAME IS NOT NULL AND TOTAL_VALUE_SOLD > 0)
  GROUP BY SALES_REP_ID, CUSTOMER_ID, tin, tout)
"""

SKU_PAIR_COUNTS_SQL = f"""
WITH {_BASKETS},
b AS (SELECT row_number() OVER () AS id, basket FROM baskets),
items AS (SELECT id, unnest(basket) AS sku FROM b),
singles AS (SELECT sku, COUNT(*) AS visits FROM items GROUP BY 1),
pairs AS (SELECT a.sku AS sku_a, c.sku AS sku_b, COUNT(*) AS visits_together
          FROM items a JOIN items c ON a.id = c.id AND a.sku < c.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, visits_together, sa.visits AS visits_a, sb.visits AS visits_b
FROM pairs JOIN singles sa ON sa.sku = sku_a JOIN singles sb ON sb.sku = sku_b
"""

FREQUENT_SKU_SETS_SQL = f"""
WITH {_BASKETS},
b AS (SELECT row_number() OVER () AS id, basket FROM baskets),
n AS (SELECT COUNT(*) AS n FROM b),
items AS (SELECT id, unnest(basket) AS sku FROM b),
s1 AS (SELECT [sku] AS items, COUNT(*) AS visits FROM items GROUP BY sku),
s2 AS (SELECT [a.sku, c.sku] AS items, COUNT(*) AS visits FROM items a JOIN items c
       ON a.id = c.id AND a.sku < c.sku GROUP BY a.sku, c.sku),
s3 AS (SELECT [a.sku, c.sku, d.sku] AS items, COUNT(*) AS visits FROM items a
       JOIN items c ON a.id = c.id AND a.sku < c.sku JOIN items d ON a.id = d.id AND c.sku < d.sku
       GROUP BY a.sku, c.sku, d.sku),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INTEGER) AS size, visits, visits / (SELECT n FROM n) AS support
FROM alls WHERE visits / (SELECT n FROM n) >= 0.001
"""

SKU_PRICE_BY_REP_SQL = """
WITH p AS (SELECT SKU_NAME, SALES_REP_ID, TOTAL_VALUE_SOLD / UNIT_SOLD AS price FROM field_entries
           WHERE SKU_NAME IS NOT NULL AND UNIT_SOLD > 0 AND TOTAL_VALUE_SOLD > 0),
m AS (SELECT SKU_NAME, MEDIAN(price) AS sku_median_price FROM p GROUP BY 1)
SELECT SKU_NAME, SALES_REP_ID, COUNT(*) AS lines, AVG(price) AS mean_price, sku_median_price,
       AVG(price) / sku_median_price AS price_ratio
FROM p JOIN m USING (SKU_NAME) WHERE SALES_REP_ID IS NOT NULL GROUP BY SKU_NAME, SALES_REP_ID, sku_median_price
"""
