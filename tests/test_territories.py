"""Balanced territories: every rule checked for every customer in plain Python."""

from collections import Counter, defaultdict

import pytest

from fieldtally.plans.territories import territory_rebalance
from fieldtally.schema import ENTRY_SCHEMA
from fieldtally.sources import load_entries
from tests.conftest import data_dir


def _check(entries, hub_reps=50):
    visits = {(r.SALES_REP_ID, r.CUSTOMER_ID, r.CHECKIN_TIME, r.CHECKOUT_TIME) for r in entries.collect()}
    knows = defaultdict(Counter)
    for rep, customer, checkin, _ in visits:
        if None not in (rep, customer, checkin):
            knows[customer][rep] += 1
    knows = {c: reps for c, reps in knows.items() if len(reps) <= hub_reps}
    got = {r.CUSTOMER_ID: r for r in territory_rebalance(entries, hub_reps).collect()}
    assert got.keys() == knows.keys()
    load = Counter()
    for r in got.values():
        load[r.rep_after] += r.visits
    for customer, reps in knows.items():
        r = got[customer]
        assert r.visits == sum(reps.values()) and r.rep_after in reps
        assert r.rep_before == min(reps, key=lambda rep: (-reps[rep], rep))
        assert all(load[r.rep_after] <= 1.05 * (load[s] + r.visits) for s in reps if s != r.rep_after)
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loads_are_even_and_most_customers_stay(spark, scale):
    got = _check(load_entries(spark, data_dir(scale)))
    stay = sum(r.visits for r in got.values() if r.rep_after == r.rep_before)
    assert len(got) >= 200 and stay >= 0.4 * sum(r.visits for r in got.values())


def _entries(spark, visits):
    return spark.createDataFrame(
        [(i, rep, None, c, None, None, None, 1.0, 1.0, f"2/3/2025 {i // 60}:{i % 60:02}", None) for i, (rep, c) in enumerate(visits)],
        ENTRY_SCHEMA,
    )


def test_one_rep_with_everything_shares(spark):
    """Made-up visits: rep 1 is the usual rep of 40 customers, which rep 2 or 3 knows too."""
    got = _check(_entries(spark, [(rep, c) for c in range(40) for rep in (1.0, 1.0, 2.0 + c % 2)]))
    assert Counter(r.rep_after for r in got.values()).keys() == {1.0, 2.0, 3.0}


def test_hubs_missing_ids_and_no_rows(spark):
    """Made-up visits: customer 1 is a hub of three reps, customer 2 has one rep."""
    entries = _entries(spark, [(1.0, 1), (2.0, 1), (3.0, 1), (2.0, 2), (None, 2), (2.0, None)])
    assert list(_check(entries, hub_reps=2)) == [2]
    assert territory_rebalance(entries.limit(0)).collect() == []
