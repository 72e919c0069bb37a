"""The monthly value bridge and the restatement of closed weeks."""

import datetime

import pytest
from pyspark.sql import functions as F

from fieldtally.plans.cohorts import MONTHLY_VALUE_BRIDGE_SQL, monthly_value_bridge
from fieldtally.plans.restatement import CLOSED_WEEK_RESTATEMENT_SQL, closed_week_restatement
from fieldtally.schema import FEED_SCHEMA, VISIT_SCHEMA
from fieldtally.sources import load_feed, load_visits
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bridge_matches_sql_and_adds_up(spark, scale):
    visits = load_visits(spark, data_dir(scale))
    got = monthly_value_bridge(visits)
    assert_same_rows(got, duckdb_result(data_dir(scale), MONTHLY_VALUE_BRIDGE_SQL))

    month = F.expr("to_date(trunc(to_timestamp_ntz(CHECKIN_TIME, 'M/d/yyyy H:mm'), 'month'))").alias("month")
    bought = visits.where("CUSTOMER_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL AND TOTAL_VALUE_SOLD > 0")
    totals = {r.month: r.v for r in bought.groupBy(month).agg(F.sum("TOTAL_VALUE_SOLD").alias("v")).collect()}
    before = 0.0
    for r in got.groupBy("month").agg(F.sum("change").alias("change")).orderBy("month").collect():
        now = totals.get(r.month, 0.0)
        assert r.change == pytest.approx(now - before, abs=1.0)
        before = now


def _visits(spark, *rows):
    return spark.createDataFrame([(i, 1.0, c, 1.0, v, t, None) for i, (c, t, v) in enumerate(rows)], VISIT_SCHEMA)


def test_bridge_names_every_movement(spark):
    """Made-up visits: 1 buys, grows, stops and returns; 2 shrinks; 3 never buys."""
    visits = _visits(
        spark, (1, "11/5/2024 9:00", 5.0), (1, "12/5/2024 9:00", 8.0), (1, "2/5/2025 9:00", 2.0), (2, "11/30/2024 9:00", 9.0),
        (2, "12/1/2024 9:00", 4.0), (2, "1/31/2025 9:00", 4.0), (3, "2/28/2025 23:00", 0.0), (None, "1/2/2025 9:00", 7.0),
    )
    got = {(r.month.month, r.movement): (r.customers, r.change) for r in monthly_value_bridge(visits).collect()}
    assert len(got) == 20
    assert {k: v for k, v in got.items() if v[0]} == {
        (11, "new"): (2, 14.0), (12, "grown"): (1, 3.0), (12, "shrunk"): (1, -5.0), (1, "lost"): (1, -8.0),
        (2, "returned"): (1, 2.0), (2, "lost"): (1, -4.0),
    }


def test_bridge_leaves_out_a_month_that_still_runs(spark):
    """Made-up visits: the first month is never over, then it is."""
    running = [(1, "2/3/2025 9:00", 5.0), (1, "2/27/2025 9:00", 5.0)]
    assert monthly_value_bridge(_visits(spark, *running)).collect() == []
    assert monthly_value_bridge(_visits(spark, *running, (2, "3/1/2025 0:00", None))).count() == 5
    assert monthly_value_bridge(_visits(spark, *running).limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatement_matches_sql(spark, scale):
    got = closed_week_restatement(load_feed(spark, data_dir(scale)))
    assert_same_rows(got, duckdb_result(data_dir(scale), CLOSED_WEEK_RESTATEMENT_SQL))


def test_restatement_by_hand(spark):
    """Made-up uploads for the week of Monday 3 February 2025, which closes on
    Wednesday 12 February at midnight."""
    uploads = [
        # Entry 1: corrected after the close, and its first version retried later still.
        (1, 1, (4, 9), 1.0, 10.0, "2/4/2025 8:00"), (2, 1, (12, 0), 1.0, 15.0, "2/4/2025 8:00"), (1, 1, (20, 9), 1.0, 10.0, "2/4/2025 8:00"),
        # Entry 2: moves to rep 2 before the close; two versions arrive at once.
        (3, 2, (5, 9), 1.0, 1.0, "2/5/2025 8:00"), (5, 2, (6, 9), 2.0, 3.0, "2/5/2025 8:00"), (4, 2, (6, 9), 1.0, 2.0, "2/5/2025 8:00"),
        # Entry 3: late. Entry 4: loses its check-in after the close. Entry 5: its week closes too late.
        (6, 3, (13, 9), None, None, "2/9/2025 23:59"), (7, 4, (9, 9), 3.0, 4.0, "2/3/2025 0:00"), (8, 4, (14, 9), 3.0, 4.0, None),
        (9, 5, (18, 9), 1.0, 99.0, "2/17/2025 8:00"),
    ]
    feed = spark.createDataFrame(
        [(u, "d", datetime.datetime(2025, 2, *at), e, rep, None, None, None, None, None, 1.0, v, t, None) for u, e, at, rep, v, t in uploads],
        FEED_SCHEMA,
    )
    monday = datetime.date(2025, 2, 3)
    assert {tuple(r) for r in closed_week_restatement(feed).collect()} == {
        (1.0, monday, 1, 10.0, 1, 15.0), (2.0, monday, 1, 3.0, 1, 3.0), (None, monday, 0, None, 1, None), (3.0, monday, 1, 4.0, 0, None),
    }
    assert closed_week_restatement(feed.limit(0)).collect() == []
