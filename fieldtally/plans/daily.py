"""Daily and monthly series: per rep, per SKU and company-wide.

All series are grouped aggregates keyed by rep (or SKU) and date, so the
shuffle moves one partial row per key and partition.  Windows over the series
are partitioned by rep or SKU and ordered by date; their partitions hold one
row per day, not the entry rows, so a busy rep does not make a large window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times
from fieldtally.operators.prefix import prefix_over_order
from fieldtally.operators.topk import top_n_per_group
from fieldtally.operators.visits import reconstruct_visits
from fieldtally.sources import load_entries

ID = "SALES_REP_ID"


def rep_daily_value(entries: DataFrame) -> DataFrame:
    """Daily value, units and entry count of every rep (NULL id and NULL date are groups)."""
    timed = with_visit_times(entries).withColumnRenamed("checkin_date", "Date")
    return timed.groupBy(ID, "Date").agg(
        F.sum("TOTAL_VALUE_SOLD").alias("daily_value"),
        F.sum("UNIT_SOLD").alias("daily_units"),
        F.count(F.lit(1)).alias("entries"),
    )


def sku_daily_totals(entries: DataFrame) -> DataFrame:
    """Units, value, buying customers and entries per SKU and check-in date."""
    timed = with_visit_times(
        entries.where(F.col("SKU_NAME").isNotNull() & F.col("CHECKIN_TIME").isNotNull())
    ).withColumnRenamed("checkin_date", "Date")
    return timed.groupBy("SKU_NAME", "Date").agg(
        F.sum("UNIT_SOLD").alias("units"),
        F.sum("TOTAL_VALUE_SOLD").alias("value"),
        F.count_distinct("CUSTOMER_ID").alias("customers"),
        F.count(F.lit(1)).alias("entries"),
    )


def daily_overview(entries: DataFrame) -> DataFrame:
    """Company-wide totals per check-in date (NULL check-in is one row)."""
    timed = with_visit_times(entries).withColumnRenamed("checkin_date", "Date")
    return timed.groupBy("Date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(ID).alias("reps"),
        F.count_distinct("CUSTOMER_ID").alias("customers"),
        F.count_distinct("SKU_NAME").alias("skus"),
        F.sum("TOTAL_VALUE_SOLD").alias("value"),
        F.sum("UNIT_SOLD").alias("units"),
        F.count(F.when(F.col("TOTAL_VALUE_SOLD") < 0, F.lit(1))).alias("returns"),
    )


def _rep_days(entries: DataFrame) -> DataFrame:
    """Value per rep and check-in date, over rows with id, value and check-in."""
    counted = with_visit_times(
        entries.where(
            F.col(ID).isNotNull()
            & F.col("TOTAL_VALUE_SOLD").isNotNull()
            & F.col("CHECKIN_TIME").isNotNull()
        )
    )
    return counted.groupBy(ID, F.col("checkin_date").alias("Date")).agg(
        F.sum("TOTAL_VALUE_SOLD").alias("daily_value")
    )


def rep_running_value(entries: DataFrame) -> DataFrame:
    """Each rep's cumulative value by day."""
    upto = Window.partitionBy(ID).orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return _rep_days(entries).withColumn("running_value", F.sum("daily_value").over(upto))


def rep_moving_average_7d(entries: DataFrame) -> DataFrame:
    """Seven-day moving average of each rep's daily value, empty days as zero.

    Each rep's dates run from its first to its last day with rows; the
    average covers the day and the six before it, from the first day on.
    """
    days = _rep_days(entries)
    spans = days.groupBy(ID).agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    calendar = spans.select(ID, F.explode(F.sequence("first", "last")).alias("Date"))
    filled = calendar.join(days, [ID, "Date"], "left").withColumn(
        "daily_value", F.coalesce(F.col("daily_value"), F.lit(0.0))
    )
    week = Window.partitionBy(ID).orderBy("Date").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg("daily_value").over(week))


def rep_month_leaderboard(entries: DataFrame, k: int = 10) -> DataFrame:
    """Top k reps by value in each calendar month, with the change from the
    rep's previous month."""
    counted = with_visit_times(
        entries.where(
            F.col(ID).isNotNull()
            & F.col("TOTAL_VALUE_SOLD").isNotNull()
            & F.col("CHECKIN_TIME").isNotNull()
        )
    )
    monthly = counted.groupBy(ID, F.trunc("checkin_date", "month").alias("month")).agg(
        F.sum("TOTAL_VALUE_SOLD").alias("value")
    )
    ranked = top_n_per_group(
        monthly,
        ["month"],
        [F.col("value").desc_nulls_last(), F.col(ID).asc_nulls_last()],
        k,
        name="rank",
        salt_cols=[ID],
    )
    previous = monthly.select(
        ID, F.add_months("month", 1).alias("month"), F.col("value").alias("prev_value")
    )
    change = F.when(
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
        F.lit(100.0) * (F.col("value") - F.col("prev_value")) / F.abs(F.col("prev_value")),
    )
    return ranked.join(previous, [ID, "month"], "left").select(
        "month", "rank", ID, "value", "prev_value", change.alias("change_pct")
    )


def rep_value_rank_all(entries: DataFrame) -> DataFrame:
    """Every rep ranked by value (shared ranks for ties) with its share of the
    total and the cumulative share in rank order."""
    values = (
        entries.where(F.col(ID).isNotNull() & F.col("TOTAL_VALUE_SOLD").isNotNull())
        .groupBy(ID)
        .agg(F.sum("TOTAL_VALUE_SOLD").alias("value"))
    )
    total = values.agg(F.sum("value")).first()[0]
    with_share = values.withColumn("share", F.try_divide(F.col("value"), F.lit(total).cast("double")))
    return prefix_over_order(
        with_share,
        "value",
        descending=True,
        tiebreak=[F.col(ID).asc_nulls_last()],
        sums={"cumulative_share": F.col("share")},
        rank_name="rank",
    ).select(ID, "value", "rank", "share", "cumulative_share")


def weekday_hour_value(entries: DataFrame) -> DataFrame:
    """Value, entries, visits and converted visits by weekday (1 = Monday) and
    hour of check-in."""
    timed = with_visit_times(entries.where(F.col("CHECKIN_TIME").isNotNull()))
    slot = [
        (F.weekday("checkin_ts") + 1).cast("int").alias("weekday"),
        F.hour("checkin_ts").cast("int").alias("hour"),
    ]
    lines = timed.groupBy(*slot).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("TOTAL_VALUE_SOLD").alias("value")
    )
    visits = (
        reconstruct_visits(entries)
        .groupBy(*slot)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(F.col("converted"), F.lit(1))).alias("converted_visits"),
        )
    )
    return lines.join(visits, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        "entries",
        "value",
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("converted_visits", F.lit(0)).alias("converted_visits"),
    )


def rep_top_skus(entries: DataFrame, n: int = 5) -> DataFrame:
    """For every rep, its n best-selling SKUs by value."""
    pairs = (
        entries.where(F.col(ID).isNotNull() & F.col("SKU_NAME").isNotNull())
        .groupBy(ID, "SKU_NAME")
        .agg(F.sum("TOTAL_VALUE_SOLD").alias("value"), F.sum("UNIT_SOLD").alias("units"))
    )
    ranked = top_n_per_group(
        pairs,
        [ID],
        [F.col("value").desc_nulls_last(), F.col("SKU_NAME").asc_nulls_last()],
        n,
        name="position",
        salt_cols=["SKU_NAME"],
    )
    return ranked.select(ID, "position", "SKU_NAME", "value", "units")


def top_customers_per_rep(entries: DataFrame, n: int = 5) -> DataFrame:
    """For every rep, its n largest customers by value, with visits made."""
    timed = with_visit_times(entries.where(F.col(ID).isNotNull() & F.col("CUSTOMER_ID").isNotNull()))
    visit = F.when(F.col("checkin_ts").isNotNull(), F.struct("checkin_ts", "checkout_ts"))
    pairs = timed.groupBy(ID, "CUSTOMER_ID").agg(
        F.sum("TOTAL_VALUE_SOLD").alias("value"), F.count_distinct(visit).alias("visits")
    )
    ranked = top_n_per_group(
        pairs,
        [ID],
        [F.col("value").desc_nulls_last(), F.col("CUSTOMER_ID").asc_nulls_last()],
        n,
        name="position",
        salt_cols=["CUSTOMER_ID"],
    )
    return ranked.select(ID, "position", "CUSTOMER_ID", "value", "visits")


def rep_daily_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_daily_value(load_entries(spark, base_dir))


def sku_daily_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_daily_totals(load_entries(spark, base_dir))


def daily_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_overview(load_entries(spark, base_dir))


def rep_running_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_running_value(load_entries(spark, base_dir))


def rep_moving_average_7d_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_moving_average_7d(load_entries(spark, base_dir))


def rep_month_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_month_leaderboard(load_entries(spark, base_dir))


def rep_value_rank_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_value_rank_all(load_entries(spark, base_dir))


def weekday_hour_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_hour_value(load_entries(spark, base_dir))


def rep_top_skus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_top_skus(load_entries(spark, base_dir))


def top_customers_per_rep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_per_rep(load_entries(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``field_entries``.
_TIN = "strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M')"

REP_DAILY_VALUE_SQL = f"""
SELECT SALES_REP_ID, CAST({_TIN} AS DATE) AS Date, SUM(TOTAL_VALUE_SOLD) AS daily_value,
       SUM(UNIT_SOLD) AS daily_units, COUNT(*) AS entries
FROM field_entries GROUP BY 1, 2
"""

SKU_DAILY_TOTALS_SQL = f"""
SELECT SKU_NAME, CAST({_TIN} AS DATE) AS Date, SUM(UNIT_SOLD) AS units, SUM(TOTAL_VALUE_SOLD) AS value,
       COUNT(DISTINCT CUSTOMER_ID) AS customers, COUNT(*) AS entries
FROM field_entries WHERE SKU_NAME IS NOT NULL AND CHECKIN_TIME IS NOT NULL GROUP BY 1, 2
"""

DAILY_OVERVIEW_SQL = f"""
SELECT CAST({_TIN} AS DATE) AS Date, COUNT(*) AS entries, COUNT(DISTINCT SALES_REP_ID) AS reps,
       COUNT(DISTINCT CUSTOMER_ID) AS customers, COUNT(DISTINCT SKU_NAME) AS skus,
       SUM(TOTAL_VALUE_SOLD) AS value, SUM(UNIT_SOLD) AS units,
       COUNT(*) FILTER (WHERE TOTAL_VALUE_SOLD < 0) AS returns
FROM field_entries GROUP BY 1
"""

_REP_DAYS = f"""
rep_days AS (
  SELECT SALES_REP_ID, CAST({_TIN} AS DATE) AS Date, SUM(TOTAL_VALUE_SOLD) AS daily_value
  FROM field_entries
  WHERE SALES_REP_ID IS NOT NULL AND TOTAL_VALUE_SOLD IS NOT NULL AND CHECKIN_TIME IS NOT NULL
  GROUP BY 1, 2)
"""

REP_RUNNING_VALUE_SQL = f"""
WITH {_REP_DAYS}
SELECT SALES_REP_ID, Date, daily_value,
       SUM(daily_value) OVER (PARTITION BY SALES_REP_ID ORDER BY Date) AS running_value
FROM rep_days
"""

REP_MOVING_AVERAGE_7D_SQL = f"""
WITH {_REP_DAYS},
spans AS (SELECT SALES_REP_ID, MIN(Date) AS f, MAX(Date) AS l FROM rep_days GROUP BY 1),
cal AS (SELECT SALES_REP_ID, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS Date FROM spans),
filled AS (SELECT c.SALES_REP_ID, c.Date, COALESCE(d.daily_value, 0) AS daily_value
           FROM cal c LEFT JOIN rep_days d USING (SALES_REP_ID, Date))
SELECT SALES_REP_ID, Date, daily_value,
       AVG(daily_value) OVER (PARTITION BY SALES_REP_ID ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

REP_MONTH_LEADERBOARD_SQL = f"""
WITH m AS (
  SELECT SALES_REP_ID, CAST(date_trunc('month', {_TIN}) AS DATE) AS month, SUM(TOTAL_VALUE_SOLD) AS value
  FROM field_entries
  WHERE SALES_REP_ID IS NOT NULL AND TOTAL_VALUE_SOLD IS NOT NULL AND CHECKIN_TIME IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY value DESC, SALES_REP_ID) AS rank FROM m)
SELECT r.month, CAST(r.rank AS BIGINT) AS rank, r.SALES_REP_ID, r.value, p.value AS prev_value,
       CASE WHEN p.value IS NULL OR p.value = 0 THEN NULL
            ELSE 100.0::DOUBLE * (r.value - p.value) / abs(p.value) END AS change_pct
FROM r LEFT JOIN m p ON p.SALES_REP_ID = r.SALES_REP_ID AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
WHERE r.rank <= 10
"""

REP_VALUE_RANK_ALL_SQL = """
WITH v AS (SELECT SALES_REP_ID, SUM(TOTAL_VALUE_SOLD) AS value FROM field_entries
           WHERE SALES_REP_ID IS NOT NULL AND TOTAL_VALUE_SOLD IS NOT NULL GROUP BY 1),
s AS (SELECT *, value / SUM(value) OVER () AS share FROM v)
SELECT SALES_REP_ID, value, CAST(RANK() OVER (ORDER BY value DESC) AS BIGINT) AS rank, share,
       SUM(share) OVER (ORDER BY value DESC, SALES_REP_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
"""

WEEKDAY_HOUR_VALUE_SQL = f"""
WITH t AS (SELECT *, {_TIN} AS tin, strptime(CHECKOUT_TIME, '%m/%d/%Y %H:%M') AS tout
           FROM field_entries WHERE CHECKIN_TIME IS NOT NULL),
lines AS (SELECT CAST(isodow(tin) AS INTEGER) AS weekday, CAST(hour(tin) AS INTEGER) AS hour,
                 COUNT(*) AS entries, SUM(TOTAL_VALUE_SOLD) AS value FROM t GROUP BY 1, 2),
visits AS (SELECT tin, bool_or(COALESCE(TOTAL_VALUE_SOLD > 0, false)) AS converted FROM t
           GROUP BY SALES_REP_ID, CUSTOMER_ID, tin, tout),
vs AS (SELECT CAST(isodow(tin) AS INTEGER) AS weekday, CAST(hour(tin) AS INTEGER) AS hour,
              COUNT(*) AS visits, COUNT(*) FILTER (WHERE converted) AS converted_visits FROM visits GROUP BY 1, 2)
SELECT weekday, hour, entries, value, visits, converted_visits FROM lines JOIN vs USING (weekday, hour)
"""

REP_TOP_SKUS_SQL = """
WITH p AS (SELECT SALES_REP_ID, SKU_NAME, SUM(TOTAL_VALUE_SOLD) AS value, SUM(UNIT_SOLD) AS units
           FROM field_entries WHERE SALES_REP_ID IS NOT NULL AND SKU_NAME IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SALES_REP_ID ORDER BY value DESC NULLS LAST, SKU_NAME) AS position FROM p)
SELECT SALES_REP_ID, CAST(position AS BIGINT) AS position, SKU_NAME, value, units FROM r WHERE position <= 5
"""

TOP_CUSTOMERS_PER_REP_SQL = f"""
WITH t AS (SELECT *, {_TIN} AS tin, strptime(CHECKOUT_TIME, '%m/%d/%Y %H:%M') AS tout FROM field_entries
           WHERE SALES_REP_ID IS NOT NULL AND CUSTOMER_ID IS NOT NULL),
p AS (SELECT SALES_REP_ID, CUSTOMER_ID, SUM(TOTAL_VALUE_SOLD) AS value,
             COUNT(DISTINCT CASE WHEN tin IS NOT NULL THEN {{'i': tin, 'o': tout}} END) AS visits
      FROM t GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SALES_REP_ID ORDER BY value DESC NULLS LAST, CUSTOMER_ID) AS position FROM p)
SELECT SALES_REP_ID, CAST(position AS BIGINT) AS position, CUSTOMER_ID, value, visits FROM r WHERE position <= 5
"""
