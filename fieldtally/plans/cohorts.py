"""Customers over the months: who keeps buying, and what moves the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.sources import load_visits

CID = "CUSTOMER_ID"


def _monthly_purchases(visits: DataFrame) -> DataFrame:
    """Rows (CUSTOMER_ID, month, value) for months with a buying visit."""
    month = F.trunc(F.to_date(parse_visit_time("CHECKIN_TIME")), "month").alias("month")
    buying = visits.where(
        F.col(CID).isNotNull() & F.col("CHECKIN_TIME").isNotNull() & (F.col("TOTAL_VALUE_SOLD") > 0)
    )
    return buying.groupBy(CID, month).agg(F.sum("TOTAL_VALUE_SOLD").alias("value"))


def _months_after(start, end):
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")


def customer_cohort_retention(visits: DataFrame) -> DataFrame:
    """For the customers who first bought in each month, how many bought in that
    and every later month up to the latest one, and for how much.  Months in
    which nobody of a cohort bought have a row too."""
    monthly = _monthly_purchases(visits)
    dated = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy(CID)))
    active = (
        dated.groupBy("cohort", _months_after(F.col("cohort"), F.col("month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
    )
    # One row per cohort from here on: its size, and the months up to the last.
    sizes = active.groupBy("cohort").agg(
        F.max(F.when(F.col("months_since") == 0, F.col("active"))).alias("customers"),
        F.max(F.add_months("cohort", F.col("months_since"))).alias("_last"),
    )
    grid = sizes.withColumn("_last", F.max("_last").over(Window.partitionBy(F.lit(1)))).select(
        "cohort", "customers",
        F.explode(F.sequence(F.lit(0), _months_after(F.col("cohort"), F.col("_last")))).alias("months_since"),
    )
    count = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", count.alias("active"),
        (count / F.col("customers")).alias("retention"), F.coalesce("value", F.lit(0.0)).alias("value"),
    )


def customer_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohort_retention(load_visits(spark, base_dir))


MOVEMENTS = ["new", "returned", "grown", "shrunk", "lost"]


def monthly_value_bridge(visits: DataFrame) -> DataFrame:
    """Why each month's value differs from that of the month before.

    Every customer whose value changed makes one movement: ``new`` (first bought
    this month), ``returned`` (bought earlier, but not the month before),
    ``grown`` or ``shrunk`` (bought in both, for at least 0.005 more or less) or
    ``lost`` (bought the month before only).  Each month has all five, up to the
    last month that has ended by the latest check-in.
    """
    by_month = Window.partitionBy(CID).orderBy("month")
    timeline = _monthly_purchases(visits).select(
        "month", "value",
        F.lag("month").over(by_month).alias("_before"), F.lag("value").over(by_month).alias("_earlier"),
        F.lead("month").over(by_month).alias("_next"),
    )
    follows = F.add_months("_before", 1) == F.col("month")
    change = F.when(follows, F.col("value") - F.col("_earlier")).otherwise(F.col("value"))
    came = (
        F.when(F.col("_before").isNull(), "new").when(~follows, "returned")
        .when(change >= 0.005, "grown").when(change <= -0.005, "shrunk")
    )
    after = F.add_months("month", 1)
    left = F.when(F.col("_next").isNull() | (F.col("_next") > after), "lost")
    moves = timeline.select(F.inline(F.array(
        F.struct(F.col("month"), came.alias("movement"), change.alias("change")),
        F.struct(after.alias("month"), left.alias("movement"), (-F.col("value")).alias("change")),
    ))).where("movement IS NOT NULL")
    sums = moves.groupBy("month", "movement").agg(F.count(F.lit(1)).alias("customers"), F.sum("change").alias("change"))

    # One row: the first month with a purchase and the last one that has ended.
    day = F.to_date(parse_visit_time("CHECKIN_TIME"))
    bought = F.col(CID).isNotNull() & (F.col("TOTAL_VALUE_SOLD") > 0)
    span = visits.agg(F.trunc(F.min(F.when(bought, day)), "month").alias("_first"), F.max(day).alias("_latest"))
    months = _months_after(F.col("_first"), F.date_add("_latest", 1))
    grid = span.select("_first", F.explode(F.sequence(F.lit(0), months)).alias("_n"), months.alias("_months")).where("_n < _months")
    rows = grid.select(
        F.add_months("_first", F.col("_n")).alias("month"), F.explode(F.array(*map(F.lit, MOVEMENTS))).alias("movement")
    )
    return rows.join(sums, ["month", "movement"], "left").select(
        "month", "movement", F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
        F.coalesce("change", F.lit(0.0)).alias("change"),
    )


def monthly_value_bridge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_value_bridge(load_visits(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``visit_archive``.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH b AS (SELECT CUSTOMER_ID, TOTAL_VALUE_SOLD AS v,
                  CAST(date_trunc('month', strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M')) AS DATE) AS m
           FROM visit_archive WHERE CUSTOMER_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL AND TOTAL_VALUE_SOLD > 0),
c AS (SELECT *, MIN(m) OVER (PARTITION BY CUSTOMER_ID) AS cohort FROM b),
months AS (SELECT DISTINCT m FROM (SELECT CAST(unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM b)),
sizes AS (SELECT cohort, COUNT(DISTINCT CUSTOMER_ID) AS customers FROM c GROUP BY 1)
SELECT s.cohort, CAST(date_diff('month', s.cohort, g.m) AS INTEGER) AS months_since, s.customers,
       COUNT(DISTINCT CUSTOMER_ID) AS active, COUNT(DISTINCT CUSTOMER_ID) / s.customers AS retention, COALESCE(SUM(v), 0) AS value
FROM sizes s JOIN months g ON g.m >= s.cohort LEFT JOIN c ON c.cohort = s.cohort AND c.m = g.m GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB dialect) over a view ``visit_archive``.
MONTHLY_VALUE_BRIDGE_SQL = """
WITH v AS (SELECT CUSTOMER_ID AS c, TOTAL_VALUE_SOLD AS v, CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE) AS d FROM visit_archive),
b AS (SELECT c, CAST(date_trunc('month', d) AS DATE) AS m, SUM(v) AS v FROM v WHERE c IS NOT NULL AND d IS NOT NULL AND v > 0 GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series((SELECT MIN(m) FROM b), (SELECT MAX(d) FROM v), INTERVAL 1 MONTH)) AS DATE) AS month),
ended AS (SELECT month FROM months WHERE last_day(month) <= (SELECT MAX(d) FROM v)),
firsts AS (SELECT c, MIN(m) AS first FROM b GROUP BY 1),
pairs AS (SELECT e.month, f.first, now.v AS now, prev.v AS prev
          FROM ended e JOIN firsts f ON f.first <= e.month
          LEFT JOIN b now ON now.c = f.c AND now.m = e.month
          LEFT JOIN b prev ON prev.c = f.c AND prev.m = e.month - INTERVAL 1 MONTH),
named AS (SELECT month, COALESCE(now, 0) - COALESCE(prev, 0) AS change,
                 CASE WHEN now IS NULL AND prev IS NULL THEN NULL WHEN now IS NULL THEN 'lost' WHEN first = month THEN 'new'
                      WHEN prev IS NULL THEN 'returned' WHEN now - prev >= 0.005 THEN 'grown' WHEN prev - now >= 0.005 THEN 'shrunk' END AS movement
          FROM pairs),
kinds AS (SELECT unnest(['new', 'returned', 'grown', 'shrunk', 'lost']) AS movement)
SELECT e.month, k.movement, COUNT(n.change) AS customers, COALESCE(SUM(n.change), 0) AS change
FROM ended e CROSS JOIN kinds k LEFT JOIN named n ON n.month = e.month AND n.movement = k.movement GROUP BY 1, 2
"""
