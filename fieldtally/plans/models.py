"""Learned and statistical models: visit conversion, forecasts, customer
segments, entry anomaly scores and next-visit recommendations.

Features are built with grouped aggregates and windows over per-day
summaries (a rep's or customer's history is at most one row per day), and
models are Spark MLlib estimators, so training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times
from fieldtally.operators.topk import top_n_per_group
from fieldtally.operators.visits import reconstruct_visits
from fieldtally.session import release_with
from fieldtally.sources import load_entries

RID, CID = "SALES_REP_ID", "CUSTOMER_ID"


def _as_of(entries: DataFrame):
    timed = with_visit_times(entries.where(F.col("CHECKIN_TIME").isNotNull()).select("CHECKIN_TIME", "CHECKOUT_TIME"))
    return timed.agg(F.max("checkin_date")).first()[0]


# --- visit conversion ----------------------------------------------------------

def _history(visits: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key and day: visits, conversions and value on all earlier days,
    and the previous day with a visit (facts known before the day starts)."""
    daily = visits.groupBy(*keys, "checkin_date").agg(
        F.count(F.lit(1)).alias("_v"),
        F.sum(F.col("converted").cast("int")).alias("_c"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("_val"),
    )
    by_day = Window.partitionBy(*keys).orderBy("checkin_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        *keys,
        "checkin_date",
        F.coalesce(F.sum("_v").over(earlier), F.lit(0)).alias(f"{prefix}_visits"),
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias(f"{prefix}_conv"),
        F.coalesce(F.sum("_val").over(earlier), F.lit(0.0)).alias(f"{prefix}_value"),
        F.lag("checkin_date").over(by_day).alias(f"{prefix}_last"),
    )


def visit_features(entries: DataFrame) -> DataFrame:
    """Visits with both ids, their outcome and features known at check-in."""
    visits = reconstruct_visits(entries.where(F.col(RID).isNotNull() & F.col(CID).isNotNull()))
    feats = visits
    for keys, prefix in (([CID], "cust"), ([RID], "rep"), ([RID, CID], "pair")):
        feats = feats.join(_history(visits, keys, prefix), [*keys, "checkin_date"], "left")
    return feats.withColumn("weekday", (F.weekday("checkin_ts")).cast("double")).withColumn(
        "hour", F.hour("checkin_ts").cast("double")
    )


def visit_conversion_model(entries: DataFrame, recent_days: int = 14, prior_weight: float = 5.0) -> DataFrame:
    """Train on visits before the last ``recent_days`` days of the data and
    score every visit in those days with the probability of a sale.

    Features: weekday, hour, and the customer's, rep's and rep-customer
    pair's earlier visits, conversion rate (shrunk toward the overall rate)
    and value per visit, and days since their previous visit.  Values,
    units and lines of the scored visit itself are never used.
    """
    as_of = _as_of(entries)
    feats = visit_features(entries).cache()
    cutoff = F.date_sub(F.lit(as_of), recent_days - 1)
    train = feats.where(F.col("checkin_date") < cutoff)
    base_rate = train.agg(F.avg(F.col("converted").cast("double"))).first()[0] or 0.0
    cols = []
    prepared = feats
    for prefix in ("cust", "rep", "pair"):
        v, c, val, last = (F.col(f"{prefix}_{x}") for x in ("visits", "conv", "value", "last"))
        prepared = (
            prepared.withColumn(f"{prefix}_rate", (c + F.lit(prior_weight * base_rate)) / (v + F.lit(prior_weight)))
            .withColumn(f"{prefix}_log_visits", F.log1p(v.cast("double")))
            .withColumn(f"{prefix}_value_per_visit", F.log1p(F.greatest(val, F.lit(0.0)) / F.greatest(v, F.lit(1))))
            .withColumn(
                f"{prefix}_gap", F.log1p(F.coalesce(F.datediff("checkin_date", last).cast("double"), F.lit(365.0)))
            )
        )
        cols += [f"{prefix}_rate", f"{prefix}_log_visits", f"{prefix}_value_per_visit", f"{prefix}_gap"]
    prepared = prepared.withColumn("label", F.col("converted").cast("double"))
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday", "hour"], outputCols=["weekday_vec", "hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=cols + ["weekday_vec", "hour_vec"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(prepared.where(F.col("checkin_date") < cutoff))
    scored = model.transform(prepared.where(F.col("checkin_date") >= cutoff))
    chances = scored.select(
        RID, CID, "checkin_ts", "checkout_ts", vector_to_array("probability")[1].alias("probability")
    )
    return release_with(chances, feats)


# --- forecasts -------------------------------------------------------------------

def rep_daily_value_forecast(entries: DataFrame, horizon: int = 7, half_life_weeks: float = 4.0) -> DataFrame:
    """Each rep's daily value for the ``horizon`` days after the data ends.

    A robust seasonal forecast: the value for a date is the weighted median of
    all the rep's daily values on the same weekday (days without sales count
    as zero).  A day's weight halves every ``half_life_weeks`` weeks.  Medians
    keep the occasional huge entry from dominating the forecast.
    """
    as_of = _as_of(entries)
    counted = with_visit_times(
        entries.where(F.col(RID).isNotNull() & F.col("TOTAL_VALUE_SOLD").isNotNull() & F.col("CHECKIN_TIME").isNotNull())
    )
    daily = counted.groupBy(RID, F.col("checkin_date").alias("Date")).agg(F.sum("TOTAL_VALUE_SOLD").alias("v"))
    reps = daily.groupBy(RID).agg(F.min("Date").alias("first"))
    calendar = reps.select(RID, F.explode(F.sequence("first", F.lit(as_of))).alias("Date"))
    filled = calendar.join(daily, [RID, "Date"], "left").withColumn("v", F.coalesce("v", F.lit(0.0)))
    age = F.datediff(F.lit(as_of), F.col("Date")) / F.lit(7.0 * half_life_weeks)
    weight = F.ceil(F.pow(F.lit(2.0), 20 - age)).cast("long")
    profile = filled.groupBy(RID, F.weekday("Date").alias("wd")).agg(
        F.percentile("v", F.lit(0.5), weight).alias("forecast_value"), F.count(F.lit(1)).alias("weeks_seen")
    )
    future = reps.select(RID, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        RID, F.date_add(F.lit(as_of), F.col("step")).alias("Date")
    )
    return future.join(profile, (future[RID] == profile[RID]) & (F.weekday(future["Date"]) == profile["wd"]), "left").select(
        future[RID].alias(RID),
        "Date",
        F.coalesce("forecast_value", F.lit(0.0)).alias("forecast_value"),
        F.coalesce("weeks_seen", F.lit(0)).alias("weeks_seen"),
    )


def sku_demand_forecast(entries: DataFrame, horizon_weeks: int = 4, half_life_weeks: float = 4.0) -> DataFrame:
    """Weekly units per SKU for the next ``horizon_weeks`` weeks from a linear
    trend over all complete weeks (never below zero).  A week's weight in the
    fit halves every ``half_life_weeks`` weeks."""
    as_of = _as_of(entries)
    rows = with_visit_times(entries.where(F.col("SKU_NAME").isNotNull() & F.col("UNIT_SOLD").isNotNull() & F.col("CHECKIN_TIME").isNotNull()))
    week = F.to_date(F.date_trunc("week", F.col("checkin_ts")))
    last_full = F.date_sub(F.to_date(F.date_trunc("week", F.lit(as_of).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))), 7)
    weekly = rows.groupBy("SKU_NAME", week.alias("week")).agg(F.sum("UNIT_SOLD").alias("units")).where(
        F.col("week") <= last_full
    )
    skus = weekly.groupBy("SKU_NAME").agg(F.min("week").alias("first"))
    calendar = skus.select(
        "SKU_NAME", F.explode(F.sequence("first", last_full, F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    filled = calendar.join(weekly, ["SKU_NAME", "week"], "left").withColumn("units", F.coalesce("units", F.lit(0.0)))
    idx = (F.datediff("week", last_full) / 7).cast("double")
    w, x, y = F.pow(F.lit(2.0), idx / half_life_weeks), idx, F.col("units")
    terms = {"w": w, "wx": w * x, "wy": w * y, "wxx": w * x * x, "wxy": w * x * y}
    sums = filled.groupBy("SKU_NAME").agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    slope = F.try_divide(
        F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy"), F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    )
    fit = sums.withColumn("slope", slope).select(
        "SKU_NAME",
        "slope",
        ((F.col("wy") - F.col("slope") * F.col("wx")) / F.col("w")).alias("intercept"),
        (F.col("wy") / F.col("w")).alias("mean"),
    )
    future = fit.select("SKU_NAME", "slope", "intercept", "mean", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("step"))
    trend = F.col("intercept") + F.col("slope") * F.col("step")
    return future.select(
        "SKU_NAME",
        F.date_add(last_full, F.col("step") * 7).alias("week_start"),
        F.greatest(F.lit(0.0), F.coalesce(trend, F.col("mean"))).alias("forecast_units"),
    )


# --- customer segments ------------------------------------------------------------

def customer_features(entries: DataFrame) -> DataFrame:
    """Buying behaviour per customer: recency, frequency, value, basket and
    SKU mix (distinct SKUs bought and the share of value in the top SKU)."""
    as_of = _as_of(entries)
    visits = reconstruct_visits(entries.where(F.col(CID).isNotNull()))
    per_visit = visits.groupBy(CID).agg(
        F.max("checkin_date").alias("last"),
        F.count(F.lit(1)).alias("visits"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value"),
        F.avg("lines").alias("basket_lines"),
        F.avg(F.col("converted").cast("double")).alias("conversion"),
    )
    sold = entries.where(F.col(CID).isNotNull() & F.col("SKU_NAME").isNotNull() & (F.col("TOTAL_VALUE_SOLD") > 0))
    by_sku = sold.groupBy(CID, "SKU_NAME").agg(F.sum("TOTAL_VALUE_SOLD").alias("v"))
    mix = by_sku.groupBy(CID).agg(
        F.count(F.lit(1)).alias("skus"), (F.max("v") / F.sum("v")).alias("top_sku_share")
    )
    return per_visit.join(mix, CID, "left").select(
        CID,
        F.datediff(F.lit(as_of), "last").cast("double").alias("recency_days"),
        F.col("visits").cast("double").alias("visits"),
        "value",
        "basket_lines",
        "conversion",
        F.coalesce(F.col("skus"), F.lit(0)).cast("double").alias("skus"),
        F.coalesce(F.col("top_sku_share"), F.lit(0.0)).alias("top_sku_share"),
    )


def customer_segments(entries: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of customers on standardized behaviour features."""
    feats = customer_features(entries)
    prepared = feats.select(
        "*",
        F.log1p("visits").alias("_f"),
        F.log1p(F.greatest("value", F.lit(0.0))).alias("_m"),
        F.log1p("recency_days").alias("_r"),
    )
    inputs = ["_r", "_f", "_m", "basket_lines", "conversion", "skus", "top_sku_share"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(prepared.na.fill(0.0, subset=["basket_lines", "conversion"]))
    out = model.transform(prepared.na.fill(0.0, subset=["basket_lines", "conversion"]))
    return out.select(
        CID, F.col("segment").cast("int"), "recency_days", "visits", "value", "basket_lines", "conversion", "skus", "top_sku_share"
    )


# --- entry anomalies ---------------------------------------------------------------

def _usual(rows: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Per ``keys``, the median of ``col`` and the median distance from it, as
    ``<col>_med`` and ``<col>_mad``; of an even number, the lower middle value.

    Equal values are counted first, so a busy rep's entries never meet in one
    task, only that rep's distinct values."""
    counts = rows.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)

    def median(of: str):
        return F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col(of)))

    return (
        counts.withColumn("_upto", F.sum("_n").over(group.orderBy("_x")))
        .withColumn("_all", F.sum("_n").over(group))
        .withColumn("_med", median("_x").over(group))
        .withColumn("_off", F.abs(F.col("_x") - F.col("_med")))
        .withColumn("_upto", F.sum("_n").over(group.orderBy("_off")))
        .groupBy(*keys)
        .agg(F.first("_med").alias(f"{col}_med"), median("_off").alias(f"{col}_mad"))
    )


def _robust_z(col: str, floor: float):
    """Robust z-score: 0.6745 (x - median) / MAD, with the MAD floored at ``floor``."""
    return F.lit(0.6745) * (F.col(col) - F.col(f"{col}_med")) / F.greatest(F.col(f"{col}_mad"), F.lit(floor))


def entry_anomaly_scores(entries: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score sold entries by how unusual their unit price (for the SKU),
    quantity (for the rep and SKU), visit duration and check-in time of day
    (for the rep) are; ``flagged`` marks scores above ``threshold``."""
    rows = with_visit_times(
        entries.where(F.col(RID).isNotNull() & F.col("SKU_NAME").isNotNull() & (F.col("UNIT_SOLD") > 0) & (F.col("TOTAL_VALUE_SOLD") > 0))
    ).select(
        "ENTRY_ID",
        RID,
        "SKU_NAME",
        F.log(F.col("TOTAL_VALUE_SOLD") / F.col("UNIT_SOLD")).alias("log_price"),
        F.log("UNIT_SOLD").alias("log_qty"),
        ((F.col("checkout_ts") - F.col("checkin_ts")).cast("long") / 60.0).alias("minutes"),
        (F.hour("checkin_ts") * 60 + F.minute("checkin_ts")).cast("double").alias("clock"),
    )
    # All that is usual for a rep and SKU in one table, so that the entries are joined once.
    usual = (
        _usual(rows, [RID, "SKU_NAME"], "log_qty")
        .join(_usual(rows, ["SKU_NAME"], "log_price"), "SKU_NAME", "left")
        .join(_usual(rows, [RID], "minutes"), RID, "left")
        .join(_usual(rows, [RID], "clock"), RID, "left")
    )
    scored = rows.join(usual, [RID, "SKU_NAME"], "left").select(
        "ENTRY_ID", RID, "SKU_NAME",
        _robust_z("log_price", 0.05).alias("price_z"),
        _robust_z("log_qty", 0.5).alias("quantity_z"),
        _robust_z("minutes", 15.0).alias("duration_z"),
        _robust_z("clock", 30.0).alias("time_z"),
    )
    zs = ["price_z", "quantity_z", "duration_z", "time_z"]
    score = F.greatest(*[F.coalesce(F.abs(F.col(z)), F.lit(0.0)) for z in zs])
    return scored.select("ENTRY_ID", RID, "SKU_NAME", *zs, score.alias("score")).withColumn(
        "flagged", F.col("score") > threshold
    )


# --- next visit ----------------------------------------------------------------------

def rep_next_visit_recommendation(entries: DataFrame, n: int = 5, default_interval_days: float = 14.0) -> DataFrame:
    """For each rep, the ``n`` known customers most worth visiting next.

    score = expected value of a visit (value per visit times the smoothed
    conversion rate) times how overdue the customer is (days since the
    rep's last visit over the rep's usual interval for it, capped at 3).
    """
    as_of = _as_of(entries)
    visits = reconstruct_visits(entries.where(F.col(RID).isNotNull() & F.col(CID).isNotNull()))
    pairs = visits.groupBy(RID, CID).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(F.col("converted").cast("int")).alias("converted"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value"),
        F.min("checkin_date").alias("first"),
        F.max("checkin_date").alias("last"),
    )
    interval = F.when(F.col("visits") > 1, F.datediff("last", "first") / (F.col("visits") - 1))
    days_since = F.datediff(F.lit(as_of), F.col("last")).cast("double")
    expected = (F.greatest(F.col("value"), F.lit(0.0)) / F.col("visits")) * (
        (F.col("converted") + 1) / (F.col("visits") + 2)
    )
    due = F.log1p(days_since / F.greatest(F.coalesce(interval, F.lit(default_interval_days)), F.lit(1.0)))
    scored = pairs.select(
        RID, CID, (expected * due).alias("score"), days_since.alias("days_since_last_visit"), expected.alias("expected_value"), "visits"
    )
    ranked = top_n_per_group(
        scored, [RID], [F.col("score").desc_nulls_last(), F.col(CID).asc_nulls_last()], n, name="position", salt_cols=[CID]
    )
    return ranked.select(RID, "position", CID, "score", "days_since_last_visit", "expected_value", "visits")


def visit_conversion_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_conversion_model(load_entries(spark, base_dir))


def rep_daily_value_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_daily_value_forecast(load_entries(spark, base_dir))


def sku_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_demand_forecast(load_entries(spark, base_dir))


def customer_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(load_entries(spark, base_dir))


def entry_anomaly_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return entry_anomaly_scores(load_entries(spark, base_dir))


def rep_next_visit_recommendation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_next_visit_recommendation(load_entries(spark, base_dir))
