"""Customers who may stop buying.

The visit history is looked at as it stood on dates 30 days apart.  What a
customer did up to such a date describes it; whether it bought in the 30 days
after is the outcome.  A logistic regression learns from several past dates, so
one good or bad month does not set its level, and gives the chance for today.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.session import checkpoint_root
from fieldtally.sources import load_visits

CID = "CUSTOMER_ID"
_SPANS = (14, 30, 60, 90, 180)


def customer_snapshots(visits: DataFrame, as_of, periods: int, days: int = 30) -> DataFrame:
    """What was known of each customer on ``as_of`` and each ``days`` before it,
    ``periods`` dates in all: one row per date (``period`` 0 is ``as_of``) and
    customer with a buying visit by then."""
    day = F.to_date(parse_visit_time("CHECKIN_TIME")).alias("day")
    daily = (
        visits.where(F.col(CID).isNotNull() & F.col("CHECKIN_TIME").isNotNull())
        .groupBy(CID, day)
        .agg(F.coalesce(F.max(F.col("TOTAL_VALUE_SOLD") > 0), F.lit(False)).alias("bought"))
    )
    dated = daily.withColumn("period", F.explode(F.sequence(F.lit(0), F.lit(periods - 1)))).withColumn(
        "ago", F.datediff(F.date_sub(F.lit(as_of), F.col("period") * days), F.col("day"))
    )
    buying = F.when(F.col("bought"), F.col("ago"))
    return (
        dated.where("ago >= 0")
        .groupBy("period", CID)
        .agg(
            F.min(buying).alias("last"),
            F.max(buying).alias("first"),
            F.count(buying).alias("buys"),
            *[F.count_if(buying < span).alias(f"buys_{span}") for span in _SPANS],
            F.count_if(F.col("ago") < 30).alias("visits_30"),
        )
        .where("buys > 0")
    )


def _described(snapshots: DataFrame) -> tuple[DataFrame, list[str]]:
    gap = (F.col("first") - F.col("last") + 14) / F.col("buys")
    columns = {
        "f_last": F.log1p("last"),
        "f_gap": F.log1p(gap),
        "f_overdue": F.log1p(F.col("last") / gap),
        "f_buys": F.log1p("buys"),
        "f_visits": F.log1p("visits_30"),
        **{f"f_{span}": F.log1p(f"buys_{span}") for span in _SPANS},
        **{f"f_over_{limit}": (F.col("last") >= limit).cast("double") for limit in (30, 60, 90)},
    }
    return snapshots.withColumns({k: v.cast("double") for k, v in columns.items()}), list(columns)


def customer_churn_risk(visits: DataFrame, learn_from: int = 6) -> DataFrame:
    """Rows (scored_on, CUSTOMER_ID, chance): the chance that a customer makes no
    buying visit in the 30 days after ``scored_on``.

    Customers are scored as of the latest check-in date, for use, and as of 30
    days earlier, for checking; each date has its own model, learned from the
    ``learn_from`` periods before it.  Without any earlier period to learn from,
    the chance is 0.5.
    """
    checkpoint_root(visits.sparkSession)
    day = F.to_date(parse_visit_time("CHECKIN_TIME"))
    as_of = visits.where(F.col("CHECKIN_TIME").isNotNull()).agg(F.max(day)).first()[0]
    snapshots = customer_snapshots(visits, as_of, learn_from + 2)
    after = snapshots.select((F.col("period") + 1).alias("period"), CID, (F.col("buys_30") == 0).cast("double").alias("stopped"))
    described, columns = _described(snapshots)
    known = described.join(after, ["period", CID], "left").select("period", CID, "stopped", *columns).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(labelCol="stopped", maxIter=100, regParam=0.001),
        ]
    )
    scored = []
    for period in (0, 1):
        rows = known.where(F.col("period") == period)
        # The outcome of a period is known once the next one has begun.
        past = known.where((F.col("period") > period) & (F.col("period") <= period + learn_from))
        chance = F.lit(0.5)
        if not past.isEmpty():
            rows = pipeline.fit(past).transform(rows)
            chance = vector_to_array("probability")[1]
        scored.append(rows.select(F.date_sub(F.lit(as_of), 30 * period).alias("scored_on"), CID, chance.alias("chance")))
    return reduce(DataFrame.unionAll, scored)


def customer_churn_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_churn_risk(load_visits(spark, base_dir))
