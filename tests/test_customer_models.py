"""Suggestions and churn chances: quality on the earlier date, which later rows
must not influence."""

import datetime

import pytest
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.functions.canonical import canonical_text
from fieldtally.plans import suggestions
from fieldtally.plans.churn import customer_churn_risk
from fieldtally.plans.suggestions import customer_sku_suggestions
from fieldtally.schema import ENTRY_SCHEMA, VISIT_SCHEMA
from fieldtally.sources import load_entries, load_visits
from tests.conftest import data_dir
from tests.test_models import _auc


def _day(text):
    return datetime.datetime.strptime(text, "%m/%d/%Y %H:%M").date()


def _hide_after(rows, day):
    """Later rows keep their time, so that the latest date stays, but nothing else."""
    later = F.to_date(parse_visit_time("CHECKIN_TIME")) > F.lit(day)
    return rows.withColumns({
        c: F.when(~F.coalesce(later, F.lit(False)), F.col(c)) for c in rows.columns if c != "CHECKIN_TIME"
    })


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_beat_random_picks(spark, scale):
    entries = load_entries(spark, data_dir(scale))
    got = customer_sku_suggestions(entries).collect()
    bought = {}
    for r in entries.collect():
        if None not in (r.CUSTOMER_ID, r.SKU_NAME, r.CHECKIN_TIME) and (r.TOTAL_VALUE_SOLD or 0) > 0:
            key, day = (r.CUSTOMER_ID, canonical_text(r.SKU_NAME)), _day(r.CHECKIN_TIME)
            bought[key] = min(day, bought.get(key, day))
    last = max(_day(r.CHECKIN_TIME) for r in entries.where("CHECKIN_TIME IS NOT NULL").collect())
    hits = picks = chance = 0
    for date in (last, last - datetime.timedelta(days=14)):
        known = {key for key, day in bought.items() if day <= date}
        skus = {sku for _, sku in known}
        suggested = {}
        for r in got:
            if r.scored_on == date:
                suggested.setdefault(r.CUSTOMER_ID, {})[r.position] = r.sku
        assert set(suggested) <= {c for c, _ in known}
        for customer in {c for c, _ in known}:
            allowed = skus - {sku for c, sku in known if c == customer}
            mine = suggested.get(customer, {})
            assert sorted(mine) == list(range(1, min(5, len(allowed)) + 1))
            assert len(set(mine.values())) == len(mine) and set(mine.values()) <= allowed
            if date < last and allowed:
                new = {sku for sku in allowed if (customer, sku) in bought}
                hits, picks = hits + len(new & set(mine.values())), picks + len(mine)
                chance += len(mine) * len(new) / len(allowed)
    assert picks >= 1000 and hits >= 2.5 * chance


def test_later_purchases_do_not_change_earlier_suggestions(spark):
    entries = load_entries(spark, data_dir("sf0.001"))
    first = customer_sku_suggestions(entries)
    date = first.agg(F.min("scored_on")).first()[0]
    again = customer_sku_suggestions(_hide_after(entries, date))
    rows = [sorted(map(tuple, s.where(F.col("scored_on") == date).collect())) for s in (first, again)]
    assert rows[0] == rows[1] != []


def test_suggestions_are_the_same_in_small_groups_and_blocks(spark, monkeypatch):
    entries = load_entries(spark, data_dir("sf0.001"))
    whole = sorted(map(tuple, customer_sku_suggestions(entries).collect()))
    for name, size in (("GROUP_PURCHASES", 400), ("BLOCK_SKUS", 40), ("CELLS", 500)):
        monkeypatch.setattr(suggestions, name, size)
    assert sorted(map(tuple, customer_sku_suggestions(entries).collect())) == whole != []


def test_churn_chances_are_right_on_the_earlier_date(spark):
    visits = load_visits(spark, data_dir("sf0.01"))
    got = customer_churn_risk(visits).collect()
    buys = [
        (r.CUSTOMER_ID, _day(r.CHECKIN_TIME))
        for r in visits.where("CUSTOMER_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL AND TOTAL_VALUE_SOLD > 0").collect()
    ]
    dates = sorted({r.scored_on for r in got})
    assert (dates[1] - dates[0]).days == 30
    for date in dates:
        assert sorted(r.CUSTOMER_ID for r in got if r.scored_on == date) == sorted({c for c, d in buys if d <= date})
    assert all(0 <= r.chance <= 1 for r in got)
    stayed = {c for c, d in buys if 0 < (d - dates[0]).days <= 30}
    early = [r for r in got if r.scored_on == dates[0]]
    stopped = [r.CUSTOMER_ID not in stayed for r in early]
    chances = [r.chance for r in early]
    assert _auc(chances, stopped) >= 0.85
    assert abs(sum(chances) - sum(stopped)) / len(early) <= 0.08


def test_later_visits_do_not_change_earlier_chances(spark):
    visits = load_visits(spark, data_dir("sf0.01"))
    first = customer_churn_risk(visits)
    date = first.agg(F.min("scored_on")).first()[0]
    chances = [
        {r.CUSTOMER_ID: r.chance for r in s.where(F.col("scored_on") == date).collect()}
        for s in (first, customer_churn_risk(_hide_after(visits, date)))
    ]
    assert chances[0] == pytest.approx(chances[1], abs=1e-6) and chances[0]


def test_empty_and_short_histories(spark):
    assert customer_sku_suggestions(spark.createDataFrame([], ENTRY_SCHEMA)).collect() == []
    assert customer_churn_risk(spark.createDataFrame([], VISIT_SCHEMA)).collect() == []
    one = spark.createDataFrame([(1, 1.0, 5, 1.0, 2.0, "2/3/2025 9:00", None)], VISIT_SCHEMA)
    assert [(r.CUSTOMER_ID, r.chance) for r in customer_churn_risk(one).collect()] == [(5, 0.5)]
