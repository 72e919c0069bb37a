"""Reports on a few made-up rows whose results are worked out by hand."""

import datetime as dt

import pytest

from fieldtally.plans import customers, daily, models, quality, skus
from fieldtally.schema import ENTRY_SCHEMA


def _entries(spark, rows):
    """Rows (entry id, rep, customer, sku, units, value, check-in, check-out)."""
    full = [(i, float(r), f"Rep {r}", c, None, None, s, u, v, a, b) for i, r, c, s, u, v, a, b in rows]
    return spark.createDataFrame(full, ENTRY_SCHEMA)


def test_each_late_version_of_an_entry_has_a_row(spark):
    late = (5, 1, 10, "a", 1.0, 5.0, "2/3/2025 9:00", "2/3/2025 10:00")
    entries = _entries(spark, [
        (4, 1, 10, "a", 1.0, 5.0, "2/10/2025 9:00", "2/10/2025 10:00"), late, late, (*late[:5], 6.0, *late[6:]),
    ])
    got = quality.late_synced_entries(entries).collect()
    assert [(r.ENTRY_ID, r.recorded_by, r.days_late) for r in got] == [(5, dt.date(2025, 2, 10), 7)] * 2


def test_shares_of_a_total_of_zero_are_null(spark):
    times = ("2/3/2025 9:00", "2/3/2025 10:00")
    entries = _entries(spark, [(1, 1, 10, "a", 1.0, 5.0, *times), (2, 2, 10, "b", -1.0, -5.0, *times)])
    assert {r.share for r in daily.rep_value_rank_all(entries).collect()} == {None}
    assert {r.cumulative_share for r in skus.sku_abc_classes(entries).collect()} == {None}


def test_forecasts_learn_from_all_weeks(spark):
    monday = dt.date(2025, 2, 3)
    days = [monday + dt.timedelta(weeks=k) for k in range(12)]
    times = [f"{d.month}/{d.day}/{d.year} 9:00" for d in days] + ["4/27/2025 9:00"]
    rows = [(k, 1, 10, "a", float(k), 100.0 if k < 3 else 0.0, t, t) for k, t in enumerate(times)]
    changed = [(*r[:4], r[4] + 50.0 * (k == 0), *r[5:]) for k, r in enumerate(rows)]
    plain = [r.forecast_units for r in models.sku_demand_forecast(_entries(spark, rows)).orderBy("week_start").collect()]
    other = [r.forecast_units for r in models.sku_demand_forecast(_entries(spark, changed)).orderBy("week_start").collect()]
    assert len(plain) == 4 and plain != other
    seen = {r.weeks_seen for r in models.rep_daily_value_forecast(_entries(spark, rows)).collect()}
    assert max(seen) == 12


@pytest.mark.parametrize("n", [1, 2, 4, 23])
def test_customers_with_equal_values_are_split_into_quintiles_by_id(spark, n):
    # All but every seventh customer were last seen on the same day.
    days = {c: 4 if c % 7 else 3 for c in range(1, n + 1)}
    values = {c: float(c % 3) for c in days}
    entries = _entries(spark, [
        (c, 1, c, "a", 1.0, values[c], f"2/{day}/2025 9:00", f"2/{day}/2025 9:10") for c, day in days.items()
    ])
    got = {r.CUSTOMER_ID: (r.r_score, r.f_score, r.m_score) for r in customers.customer_rfm(entries).collect()}

    def scores(measure):
        return {c: 1 + 5 * i // n for i, c in enumerate(sorted(days, key=lambda c: (measure[c], c)))}

    r, f, m = scores(days), scores(dict.fromkeys(days, 1)), scores(values)
    assert got == {c: (r[c], f[c], m[c]) for c in days}
