"""Cached tables live as long as the result that reads them."""

import gc

import pytest

from fieldtally.plans import approx, customers, exports, models, skus
from fieldtally.session import release_with
from fieldtally.sources import load_entries
from tests.conftest import data_dir


def _cached(spark):
    gc.collect()
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_released_after_the_last_use(spark):
    before = _cached(spark)
    table = spark.range(100).selectExpr("id * 3 AS tripled").persist()
    result = release_with(table.groupBy().sum("tripled"), table)
    del table
    assert result.first()[0] == 14850 and _cached(spark) == before + 1
    del result
    assert _cached(spark) == before


@pytest.mark.parametrize("report", [
    approx.approx_sku_heavy_hitters, customers.customer_rfm, customers.shared_customers_between_reps,
    models.visit_conversion_model, skus.sku_pair_counts, skus.frequent_sku_sets, skus.sku_association_rules,
], ids=lambda f: f.__name__)
def test_reports_leave_nothing_cached(spark, report):
    before = _cached(spark)
    assert report(load_entries(spark, data_dir("sf0.001"))).collect()
    assert _cached(spark) == before


@pytest.mark.parametrize("job", [exports.leaderboard_export, exports.rep_report_export, exports.rep_workbook_export])
def test_exports_leave_nothing_cached(spark, tmp_path, job):
    before = _cached(spark)
    assert job(load_entries(spark, data_dir("sf0.001")), str(tmp_path / "out")).collect()
    assert _cached(spark) == before
