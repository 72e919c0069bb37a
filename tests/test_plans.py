"""Physical plans: pruned and filtered scans, top-k without a full sort,
broadcast joins to bounded rankings, and no Python in the core reports."""

from fieldtally.plans import leaderboards
from fieldtally.sources import load_entries
from tests.conftest import data_dir


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reads_two_columns_and_takes_ordered(spark):
    df = leaderboards.top_skus_by_value(load_entries(spark, data_dir("sf0.01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<SKU_NAME:string,TOTAL_VALUE_SOLD:double>" in plan
    assert "Python" not in plan


def test_filters_reach_the_scan(spark):
    df = leaderboards.dataset_overview(load_entries(spark, data_dir("sf0.01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(TOTAL_VALUE_SOLD)]" in plan
