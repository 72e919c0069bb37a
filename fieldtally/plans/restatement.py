"""What late uploads and corrections changed in weeks already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.sources import load_feed


def closed_week_restatement(feed: DataFrame, grace_days: int = 2) -> DataFrame:
    """Each rep's weekly entries and value as known when the week was closed,
    next to those of today.

    A week (named by its Monday) closes ``grace_days`` after its Sunday ends.
    An upload's version of an entry holds from its arrival until the next
    version's, so one pass over the versions gives the totals of both times.
    Retries keep the time of their first arrival.  Weeks that close after the
    latest arrival are left out.
    """
    arrivals = feed.groupBy("ENTRY_ID", "upload_id").agg(
        F.min(F.struct("received_at", "SALES_REP_ID", "TOTAL_VALUE_SOLD", "CHECKIN_TIME")).alias("_v")
    )
    in_order = Window.partitionBy("ENTRY_ID").orderBy("_v.received_at", "upload_id")
    versions = arrivals.select("_v.*", F.lead("_v.received_at").over(in_order).alias("_replaced"))
    week = F.to_date(F.date_trunc("week", parse_visit_time("CHECKIN_TIME")))
    closes = F.date_add("week", 7 + grace_days).cast("timestamp_ntz")
    latest = feed.agg(F.max("received_at").alias("_latest"))
    dated = (
        versions.withColumn("week", week)
        .withColumn("_closes", closes)
        .join(F.broadcast(latest), F.col("_closes") <= F.col("_latest"))
        .withColumn("_closed", (F.col("received_at") < F.col("_closes")) & (F.col("_replaced").isNull() | (F.col("_replaced") >= F.col("_closes"))))
        .withColumn("_current", F.col("_replaced").isNull())
        .where("_closed OR _current")
    )

    def totals(kind: str) -> list:
        known = F.col(f"_{kind}")
        return [F.count_if(known).alias(f"{kind}_entries"), F.sum(F.when(known, F.col("TOTAL_VALUE_SOLD"))).alias(f"{kind}_value")]

    return dated.groupBy("SALES_REP_ID", "week").agg(*totals("closed"), *totals("current"))


def closed_week_restatement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return closed_week_restatement(load_feed(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``entry_feed``.
CLOSED_WEEK_RESTATEMENT_SQL = """
WITH f AS (SELECT ENTRY_ID AS e, upload_id AS u, MIN(received_at) AS r, ANY_VALUE(SALES_REP_ID) AS rep, ANY_VALUE(TOTAL_VALUE_SOLD) AS v,
                  CAST(date_trunc('week', strptime(ANY_VALUE(CHECKIN_TIME), '%m/%d/%Y %H:%M')) AS DATE) AS week
           FROM entry_feed GROUP BY 1, 2),
weeks AS (SELECT DISTINCT week, week + INTERVAL 9 DAY AS closes FROM f WHERE week + INTERVAL 9 DAY <= (SELECT MAX(r) FROM f)),
closed AS (SELECT w.week, x.rep, COUNT(*) AS n, SUM(x.v) AS v
           FROM (SELECT closes, e, MAX((r, u)) AS last FROM f JOIN weeks ON r < closes GROUP BY 1, 2) k
           JOIN weeks w ON w.closes = k.closes JOIN f x ON x.e = k.e AND (x.r, x.u) = k.last AND x.week = w.week GROUP BY 1, 2),
today AS (SELECT week, rep, COUNT(*) AS n, SUM(v) AS v
          FROM (SELECT * FROM f QUALIFY ROW_NUMBER() OVER (PARTITION BY e ORDER BY r DESC, u DESC) = 1)
          WHERE week IN (SELECT week FROM weeks) GROUP BY 1, 2)
SELECT COALESCE(c.rep, t.rep) AS SALES_REP_ID, COALESCE(c.week, t.week) AS week, COALESCE(c.n, 0) AS closed_entries, c.v AS closed_value,
       COALESCE(t.n, 0) AS current_entries, t.v AS current_value
FROM closed c FULL JOIN today t ON c.week = t.week AND c.rep IS NOT DISTINCT FROM t.rep
"""
