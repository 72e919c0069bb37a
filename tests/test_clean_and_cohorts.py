"""The cleaned entry table against plain Python, and cohorts against SQL."""

import datetime
import unicodedata
from collections import Counter

import pytest

from fieldtally.plans.clean_entries import clean_entry_table
from fieldtally.plans.cohorts import CUSTOMER_COHORT_RETENTION_SQL, customer_cohort_retention
from fieldtally.schema import ENTRY_SCHEMA, VISIT_SCHEMA
from fieldtally.sinks.versioned import read_current
from fieldtally.sources import load_entries, load_visits
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result


def _clean(text):
    return None if text is None else " ".join(unicodedata.normalize("NFC", text).split()) or None


def _time(text):
    return None if text is None else datetime.datetime.strptime(text, "%m/%d/%Y %H:%M")


def _brute_force(rows):
    counts = {}
    for r in rows:
        pairs = [("rep", r.SALES_REP_ID, r.SALES_REP), ("code", r.CUSTOMER_ID, r.CUSTOMER_CODE), ("name", r.CUSTOMER_ID, r.CUSTOMER_NAME)]
        sku = _clean(r.SKU_NAME)
        for kind, key, text in [*pairs, ("sku", sku and sku.upper(), sku)]:
            if key is not None and _clean(text):
                counts.setdefault((kind, key), Counter())[_clean(text)] += 1

    def usual(kind, key, text):
        if key is None:
            return _clean(text)
        found = counts.get((kind, key))
        return min(found, key=lambda t: (-found[t], t)) if found else None

    out = set()
    for r in rows:
        sku = _clean(r.SKU_NAME)
        out.add((
            r.ENTRY_ID, r.SALES_REP_ID, usual("rep", r.SALES_REP_ID, r.SALES_REP), r.CUSTOMER_ID,
            usual("code", r.CUSTOMER_ID, r.CUSTOMER_CODE), usual("name", r.CUSTOMER_ID, r.CUSTOMER_NAME),
            sku and usual("sku", sku.upper(), sku), r.UNIT_SOLD, r.TOTAL_VALUE_SOLD, _time(r.CHECKIN_TIME), _time(r.CHECKOUT_TIME),
        ))
    return out


def _check(entries, folder):
    got = [tuple(r) for r in clean_entry_table(entries, folder).collect()]
    assert set(got) == _brute_force(entries.collect())
    assert len(got) == len(set(got))
    assert read_current(entries.sparkSession, folder).count() == len(got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_table_matches_plain_python(spark, tmp_path, scale):
    _check(load_entries(spark, data_dir(scale)), str(tmp_path))


def test_ties_blanks_and_missing_ids(spark, tmp_path):
    """Made-up entries."""
    names = [(1.0, "b  b"), (1.0, "a"), (1.0, " a "), (1.0, "b b"), (None, " B\tB "), (None, " "), (2.0, " "), (1.0, None)]
    rows = [
        (i // 2, rep, text, None, "C ", text, ["tea", "Tea", None, " "][i % 4], 1.0, None, "2/3/2025 9:00", None)
        for i, (rep, text) in enumerate(names)
    ]
    _check(spark.createDataFrame(rows + rows, ENTRY_SCHEMA), str(tmp_path))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cohorts_match_sql(spark, scale):
    got = customer_cohort_retention(load_visits(spark, data_dir(scale)))
    assert_same_rows(got, duckdb_result(data_dir(scale), CUSTOMER_COHORT_RETENTION_SQL))
    assert all(r.active == r.customers for r in got.where("months_since = 0").collect())


def test_months_without_buyers_have_a_row(spark):
    """Made-up visits: customer 1 buys in November and February, customer 2 in December."""
    days = [(1, "11/30/2024 9:00", 5.0), (1, "2/1/2025 9:00", 7.0), (2, "12/5/2024 9:00", 3.0), (2, "1/5/2025 9:00", 0.0)]
    visits = spark.createDataFrame([(i, 1.0, c, 1.0, v, t, None) for i, (c, t, v) in enumerate(days)], VISIT_SCHEMA)
    got = customer_cohort_retention(visits).orderBy("cohort", "months_since").collect()
    assert [(r.cohort.month, *tuple(r)[1:]) for r in got] == [
        (11, 0, 1, 1, 1.0, 5.0), (11, 1, 1, 0, 0.0, 0.0), (11, 2, 1, 0, 0.0, 0.0), (11, 3, 1, 1, 1.0, 7.0),
        (12, 0, 1, 1, 1.0, 3.0), (12, 1, 1, 0, 0.0, 0.0), (12, 2, 1, 0, 0.0, 0.0),
    ]
    assert customer_cohort_retention(visits.limit(0)).collect() == []
