"""Leaderboards: best and worst SKUs, top customers, top reps, overview.

Each leaderboard is one grouped sum followed by a top-k.  The sum runs as a
partial aggregate on every partition before the shuffle, so the shuffle moves
one row per group and partition; the top-k keeps k rows per partition before
the final merge.  Ties at the cut always go to the smaller key, NULL last,
so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import duration_seconds, parse_visit_time
from fieldtally.operators.topk import top_k
from fieldtally.sources import load_entries


def _ranked_sum(entries, key, measure, alias, k, ascending):
    totals = entries.groupBy(key).agg(F.sum(measure).alias(alias))
    total = F.col(alias).asc_nulls_last() if ascending else F.col(alias).desc_nulls_last()
    return top_k(totals, [total, F.col(key).asc_nulls_last()], k)


def top_skus_by_quantity(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with the most units; names exactly as written, NULL a group."""
    return _ranked_sum(entries, "SKU_NAME", "UNIT_SOLD", "Total_unit_sold", k, False)


def top_skus_by_value(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with the most value sold."""
    return _ranked_sum(entries, "SKU_NAME", "TOTAL_VALUE_SOLD", "Total_value_sold", k, False)


def bottom_skus_by_quantity(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with the fewest units; zero and negative totals are small."""
    return _ranked_sum(entries, "SKU_NAME", "UNIT_SOLD", "Total_unit_sold", k, True)


def bottom_skus_by_value(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with the least value sold."""
    return _ranked_sum(entries, "SKU_NAME", "TOTAL_VALUE_SOLD", "Total_value_sold", k, True)


def top_customers_by_value(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k customer ids with the most value purchased; a NULL id may rank."""
    return _ranked_sum(entries, "CUSTOMER_ID", "TOTAL_VALUE_SOLD", "total_value_purchased", k, False)


def top_reps_by_value(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k rep ids with the most value sold; names are ignored."""
    return _ranked_sum(entries, "SALES_REP_ID", "TOTAL_VALUE_SOLD", "total_value_sold", k, False)


def top_reps_by_time(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k rep ids with the most seconds between check-in and check-out.

    Time is counted per entry row, so a visit with several lines counts
    several times; negative durations subtract.
    """
    timed = entries.where(F.col("SALES_REP_ID").isNotNull()).select(
        "SALES_REP_ID",
        duration_seconds(parse_visit_time("CHECKIN_TIME"), parse_visit_time("CHECKOUT_TIME"))
        .cast("double")
        .alias("seconds"),
    )
    return _ranked_sum(timed, "SALES_REP_ID", "seconds", "total_time_spent", k, False)


def dataset_overview(entries: DataFrame) -> DataFrame:
    """Rows, distinct reps and distinct customers among entries with a value.

    Always one row, also for empty input.
    """
    valued = entries.where(F.col("TOTAL_VALUE_SOLD").isNotNull())
    return valued.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("SALES_REP_ID").alias("unique_sales_reps"),
        F.count_distinct("CUSTOMER_ID").alias("unique_customers"),
    )


def top_skus_by_quantity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_skus_by_quantity(load_entries(spark, base_dir))


def top_skus_by_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_skus_by_value(load_entries(spark, base_dir))


def bottom_skus_by_quantity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_skus_by_quantity(load_entries(spark, base_dir))


def bottom_skus_by_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_skus_by_value(load_entries(spark, base_dir))


def top_customers_by_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_by_value(load_entries(spark, base_dir))


def top_reps_by_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_reps_by_value(load_entries(spark, base_dir))


def top_reps_by_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_reps_by_time(load_entries(spark, base_dir))


def dataset_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset_overview(load_entries(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``field_entries``; each states
# what the report of the same name returns.
TOP_SKUS_BY_QUANTITY_SQL = """
SELECT SKU_NAME, SUM(UNIT_SOLD) AS Total_unit_sold
FROM field_entries GROUP BY SKU_NAME
ORDER BY Total_unit_sold DESC NULLS LAST, SKU_NAME ASC NULLS LAST LIMIT 10
"""

TOP_SKUS_BY_VALUE_SQL = """
SELECT SKU_NAME, SUM(TOTAL_VALUE_SOLD) AS Total_value_sold
FROM field_entries GROUP BY SKU_NAME
ORDER BY Total_value_sold DESC NULLS LAST, SKU_NAME ASC NULLS LAST LIMIT 10
"""

BOTTOM_SKUS_BY_QUANTITY_SQL = """
SELECT SKU_NAME, SUM(UNIT_SOLD) AS Total_unit_sold
FROM field_entries GROUP BY SKU_NAME
ORDER BY Total_unit_sold ASC NULLS LAST, SKU_NAME ASC NULLS LAST LIMIT 10
"""

BOTTOM_SKUS_BY_VALUE_SQL = """
SELECT SKU_NAME, SUM(TOTAL_VALUE_SOLD) AS Total_value_sold
FROM field_entries GROUP BY SKU_NAME
ORDER BY Total_value_sold ASC NULLS LAST, SKU_NAME ASC NULLS LAST LIMIT 10
"""

TOP_CUSTOMERS_BY_VALUE_SQL = """
SELECT CUSTOMER_ID, SUM(TOTAL_VALUE_SOLD) AS total_value_purchased
FROM field_entries GROUP BY CUSTOMER_ID
ORDER BY total_value_purchased DESC NULLS LAST, CUSTOMER_ID ASC NULLS LAST LIMIT 10
"""

TOP_REPS_BY_VALUE_SQL = """
SELECT SALES_REP_ID, SUM(TOTAL_VALUE_SOLD) AS total_value_sold
FROM field_entries GROUP BY SALES_REP_ID
ORDER BY total_value_sold DESC NULLS LAST, SALES_REP_ID ASC NULLS LAST LIMIT 10
"""

TOP_REPS_BY_TIME_SQL = """
SELECT SALES_REP_ID,
       SUM(CAST(EPOCH(strptime(CHECKOUT_TIME, '%m/%d/%Y %H:%M'))
              - EPOCH(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M')) AS DOUBLE)) AS total_time_spent
FROM field_entries WHERE SALES_REP_ID IS NOT NULL GROUP BY SALES_REP_ID
ORDER BY total_time_spent DESC NULLS LAST, SALES_REP_ID ASC NULLS LAST LIMIT 10
"""

DATASET_OVERVIEW_SQL = """
SELECT COUNT(*) AS total_records, COUNT(DISTINCT SALES_REP_ID) AS unique_sales_reps,
       COUNT(DISTINCT CUSTOMER_ID) AS unique_customers
FROM field_entries WHERE TOTAL_VALUE_SOLD IS NOT NULL
"""
