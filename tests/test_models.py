"""Models: held-out quality of the conversion model and forecasts, planted
anomalies, and the shape of segments and recommendations."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times
from fieldtally.operators.visits import reconstruct_visits
from fieldtally.plans import models
from fieldtally.sources import load_entries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def entries(spark):
    return load_entries(spark, data_dir("sf0.01"))


def _auc(scores, labels):
    pdf = pd.DataFrame({"s": scores, "y": labels})
    ranks = pdf.s.rank()
    pos = pdf.y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_visit_conversion_model_quality(entries):
    scored = models.visit_conversion_model(entries)
    truth = reconstruct_visits(entries).select(
        "SALES_REP_ID", "CUSTOMER_ID", "checkin_ts", "checkout_ts", F.col("converted").cast("double").alias("y")
    )
    keys = ["SALES_REP_ID", "CUSTOMER_ID", "checkin_ts", "checkout_ts"]
    joined = scored.toPandas().merge(truth.toPandas(), on=keys, how="left")
    assert joined.y.notna().all()
    assert joined.probability.between(0, 1).all()
    assert _auc(joined.probability, joined.y) >= 0.60
    assert abs(joined.probability.mean() - joined.y.mean()) <= 0.05
    last = with_visit_times(entries).agg(F.max("checkin_date")).first()[0]
    dates = pd.to_datetime(joined.checkin_ts).dt.date
    assert dates.min() >= last - datetime.timedelta(days=13)


def _holdout(entries, days):
    timed = with_visit_times(entries)
    last = timed.agg(F.max("checkin_date")).first()[0]
    cut = last - datetime.timedelta(days=days)
    history = timed.where(F.col("checkin_date") <= F.lit(cut)).select(*entries.columns)
    future = timed.where(F.col("checkin_date") > F.lit(cut))
    return history, future, cut


def test_rep_forecast_beats_zero_on_held_out_week(entries):
    history, future, cut = _holdout(entries, 7)
    fc = models.rep_daily_value_forecast(history).toPandas()
    actual = (
        future.where(F.col("SALES_REP_ID").isNotNull() & F.col("TOTAL_VALUE_SOLD").isNotNull())
        .groupBy("SALES_REP_ID", F.col("checkin_date").alias("Date"))
        .agg(F.sum("TOTAL_VALUE_SOLD").alias("actual"))
        .toPandas()
    )
    assert len(fc) == fc.SALES_REP_ID.nunique() * 7
    merged = fc.merge(actual, on=["SALES_REP_ID", "Date"], how="left").fillna({"actual": 0.0})
    mae = (merged.forecast_value - merged.actual).abs().mean()
    assert mae < merged.actual.abs().mean()


def test_sku_forecast_shape_and_held_out_error(entries):
    history, future, cut = _holdout(entries, 28)
    fc = models.sku_demand_forecast(history).toPandas()
    assert (fc.forecast_units >= 0).all()
    assert fc.groupby("SKU_NAME").size().eq(4).all()
    actual = (
        with_visit_times(future.select(*entries.columns))
        .where(F.col("SKU_NAME").isNotNull() & F.col("UNIT_SOLD").isNotNull())
        .groupBy("SKU_NAME", F.to_date(F.date_trunc("week", "checkin_ts")).alias("week_start"))
        .agg(F.sum("UNIT_SOLD").alias("actual"))
        .toPandas()
    )
    merged = fc.merge(actual, on=["SKU_NAME", "week_start"], how="inner")
    assert len(merged) > 0
    assert (merged.forecast_units - merged.actual).abs().mean() < merged.actual.abs().mean()


def test_customer_segments(entries):
    seg = models.customer_segments(entries, k=5).toPandas()
    customers = entries.where(F.col("CUSTOMER_ID").isNotNull() & F.col("CHECKIN_TIME").isNotNull()).select("CUSTOMER_ID").distinct().count()
    assert len(seg) == customers == seg.CUSTOMER_ID.nunique()
    assert set(seg.segment) == set(range(5))


def test_planted_price_errors_are_flagged(spark, entries):
    # Made-up rows: copies of real sold lines with the value typed 100 times too large.
    sold = entries.where((F.col("UNIT_SOLD") > 0) & (F.col("TOTAL_VALUE_SOLD") > 0) & F.col("SKU_NAME").isNotNull() & F.col("SALES_REP_ID").isNotNull())
    planted = sold.orderBy("ENTRY_ID").limit(5).withColumn("ENTRY_ID", -F.col("ENTRY_ID")).withColumn(
        "TOTAL_VALUE_SOLD", F.col("TOTAL_VALUE_SOLD") * 100
    )
    scores = models.entry_anomaly_scores(entries.unionByName(planted)).toPandas()
    flagged = scores[scores.ENTRY_ID < 0]
    assert len(flagged) == 5 and flagged.flagged.all()
    assert scores[scores.ENTRY_ID >= 0].flagged.mean() < 0.05


def test_usual_values_are_exact_medians(spark):
    values = {1: [1.0, 2.0, 3.0, 10.0], 2: [5.0] * 3000 + [6.0] * 2999, 3: [7.0, None], 4: [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k int, x double")
    got = {r.k: (r.x_med, r.x_mad) for r in models._usual(rows.repartition(7), ["k"], "x").collect()}
    assert got == {1: (2.0, 1.0), 2: (5.0, 0.0), 3: (7.0, 0.0)}


def test_next_visit_recommendations_are_ranked(entries):
    rec = models.rep_next_visit_recommendation(entries, n=5).toPandas()
    for _, g in rec.groupby("SALES_REP_ID"):
        assert list(g.sort_values("position").position) == list(range(1, len(g) + 1))
        assert g.sort_values("position").score.is_monotonic_decreasing
    pairs = entries.where(F.col("SALES_REP_ID").isNotNull() & F.col("CUSTOMER_ID").isNotNull() & F.col("CHECKIN_TIME").isNotNull())
    counts = pairs.groupBy("SALES_REP_ID").agg(F.count_distinct("CUSTOMER_ID").alias("c")).toPandas()
    expected = {r.SALES_REP_ID: min(5, r.c) for r in counts.itertuples()}
    assert rec.groupby("SALES_REP_ID").size().to_dict() == expected
