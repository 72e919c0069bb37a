"""Approximate counts for dashboards over very large histories.

Distinct counts use Theta sketches: each partition builds a small sketch,
sketches merge across the shuffle, and a sketch with at most 2^14 entries is
exact (so small reps get exact counts) and otherwise has a relative standard
error below 1 %.  Quantiles use ``percentile_approx``, whose answers are
values of the data with a bounded rank error.  None of them holds a whole
group in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times
from fieldtally.session import release_with
from fieldtally.sources import load_entries

SKETCH_LG_ENTRIES = 14


def approx_distinct(col: str):
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), SKETCH_LG_ENTRIES)).cast("double")


def approx_distinct_customers_per_rep(entries: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact entries per rep id."""
    return (
        entries.where(F.col("SALES_REP_ID").isNotNull())
        .groupBy("SALES_REP_ID")
        .agg(approx_distinct("CUSTOMER_ID").alias("customers_estimate"), F.count(F.lit(1)).alias("entries"))
    )


def approx_dataset_overview(entries: DataFrame) -> DataFrame:
    """Exact row count and estimated distinct reps and customers among valued rows."""
    valued = entries.where(F.col("TOTAL_VALUE_SOLD").isNotNull())
    return valued.agg(
        F.count(F.lit(1)).cast("double").alias("total_records"),
        approx_distinct("SALES_REP_ID").alias("unique_sales_reps"),
        approx_distinct("CUSTOMER_ID").alias("unique_customers"),
    )


def approx_sku_heavy_hitters(entries: DataFrame, threshold: float = 0.01) -> DataFrame:
    """SKUs holding at least ``threshold`` of the entries that name a SKU.

    Counts per SKU are combined on every partition before the shuffle, so the
    shuffle carries one row per SKU and partition; the counts are exact,
    which is within any error the report allows.
    """
    named = entries.where(F.col("SKU_NAME").isNotNull())
    counts = named.groupBy("SKU_NAME").agg(F.count(F.lit(1)).alias("c")).cache()
    n = counts.agg(F.sum("c")).first()[0] or 0
    frequent = counts.where(F.col("c") >= F.lit(threshold * n))
    return release_with(frequent.select("SKU_NAME", F.col("c").cast("double").alias("entries_estimate")), counts)


def approx_daily_value_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each rep's daily value."""
    counted = with_visit_times(
        entries.where(
            F.col("SALES_REP_ID").isNotNull()
            & F.col("TOTAL_VALUE_SOLD").isNotNull()
            & F.col("CHECKIN_TIME").isNotNull()
        )
    )
    daily = counted.groupBy("SALES_REP_ID", "checkin_date").agg(F.sum("TOTAL_VALUE_SOLD").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("SALES_REP_ID").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "SALES_REP_ID", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def run_sql_over_entries(spark: SparkSession, entries: DataFrame, sql: str, view: str = "field_entries") -> DataFrame:
    """Run a caller's Spark SQL query with the entries registered as ``view``."""
    entries.createOrReplaceTempView(view)
    return spark.sql(sql)


# A caller query used when none is given: value and entries per rep and month.
DEFAULT_CALLER_SQL = """
SELECT SALES_REP_ID,
       trunc(to_date(to_timestamp_ntz(CHECKIN_TIME, 'M/d/yyyy H:mm')), 'month') AS month,
       SUM(TOTAL_VALUE_SOLD) AS value, COUNT(*) AS entries
FROM field_entries
GROUP BY 1, 2
"""


def approx_distinct_customers_per_rep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_customers_per_rep(load_entries(spark, base_dir))


def approx_dataset_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_dataset_overview(load_entries(spark, base_dir))


def approx_sku_heavy_hitters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_sku_heavy_hitters(load_entries(spark, base_dir))


def approx_daily_value_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_value_quantiles(load_entries(spark, base_dir))


def caller_sql_over_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_sql_over_entries(spark, load_entries(spark, base_dir), DEFAULT_CALLER_SQL)
