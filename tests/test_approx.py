"""Approximate reports stay within their stated error of the exact answer."""

import pytest

from fieldtally.plans import approx
from fieldtally.sources import load_entries
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_customers_per_rep(spark, scale):
    exact = duckdb_result(
        data_dir(scale),
        "SELECT SALES_REP_ID, COUNT(DISTINCT CUSTOMER_ID) AS c, COUNT(*) AS n FROM field_entries "
        "WHERE SALES_REP_ID IS NOT NULL GROUP BY 1",
    )
    want = {r.SALES_REP_ID: (r.c, r.n) for r in exact.itertuples()}
    got = approx.approx_distinct_customers_per_rep(load_entries(spark, data_dir(scale))).collect()
    assert len(got) == len(want)
    for r in got:
        c, n = want[r.SALES_REP_ID]
        assert r.entries == n
        if c <= 100:
            assert r.customers_estimate == c
        else:
            assert abs(r.customers_estimate - c) <= 0.05 * c


def test_dataset_overview(spark):
    exact = duckdb_result(
        data_dir("sf0.1"),
        "SELECT COUNT(*) n, COUNT(DISTINCT SALES_REP_ID) r, COUNT(DISTINCT CUSTOMER_ID) c "
        "FROM field_entries WHERE TOTAL_VALUE_SOLD IS NOT NULL",
    ).iloc[0]
    got = approx.approx_dataset_overview(load_entries(spark, data_dir("sf0.1"))).first()
    assert got.total_records == exact.n
    assert abs(got.unique_sales_reps - exact.r) <= 0.03 * exact.r
    assert abs(got.unique_customers - exact.c) <= 0.03 * exact.c


def test_heavy_hitters(spark):
    exact = duckdb_result(data_dir("sf0.01"), "SELECT SKU_NAME, COUNT(*) c FROM field_entries WHERE SKU_NAME IS NOT NULL GROUP BY 1")
    n = exact.c.sum()
    got = {r.SKU_NAME: r.entries_estimate for r in approx.approx_sku_heavy_hitters(load_entries(spark, data_dir("sf0.01"))).collect()}
    for r in exact.itertuples():
        if r.c >= 0.01 * n:
            assert r.SKU_NAME in got
        if r.c < 0.009 * n:
            assert r.SKU_NAME not in got
        if r.SKU_NAME in got:
            assert abs(got[r.SKU_NAME] - r.c) <= 0.001 * n


def test_daily_value_quantiles(spark):
    daily = duckdb_result(
        data_dir("sf0.01"),
        "SELECT SALES_REP_ID, CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE) d, SUM(TOTAL_VALUE_SOLD) v "
        "FROM field_entries WHERE SALES_REP_ID IS NOT NULL AND TOTAL_VALUE_SOLD IS NOT NULL AND CHECKIN_TIME IS NOT NULL GROUP BY 1, 2",
    )
    values = {k: sorted(g.v) for k, g in daily.groupby("SALES_REP_ID")}
    got = approx.approx_daily_value_quantiles(load_entries(spark, data_dir("sf0.01"))).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[r.SALES_REP_ID]
        days = len(vs)
        assert r.days == days
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, "estimate must be one of the daily values"
            tol = 0.01 * days + 1
            assert any(abs(rank - q * days) <= tol for rank in ranks)


def test_caller_sql(spark):
    base = data_dir("sf0.01")
    got = approx.caller_sql_over_entries_job(spark, base)
    expected = duckdb_result(
        base,
        "SELECT SALES_REP_ID, CAST(date_trunc('month', strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M')) AS DATE) AS month, "
        "SUM(TOTAL_VALUE_SOLD) AS value, COUNT(*) AS entries FROM field_entries GROUP BY 1, 2",
    )
    assert_same_rows(got, expected)
