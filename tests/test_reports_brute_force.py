"""Reports without reference SQL, checked against plain-Python versions
computed from the same table."""

import collections
import itertools
import math
import unicodedata

import pandas as pd
import pytest

from fieldtally.plans import customers as cu
from fieldtally.plans import skus as sk
from fieldtally.sources import load_entries
from tests.conftest import data_dir
from tests.oracle import duckdb_result


def _entries_pdf(scale):
    return duckdb_result(data_dir(scale), "SELECT * FROM field_entries")


def _canon(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).upper()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sku_name_variants(spark, scale):
    pdf = _entries_pdf(scale)
    names = pdf[pdf.SKU_NAME.notna()]
    groups = collections.defaultdict(collections.Counter)
    for name in names.SKU_NAME:
        groups[_canon(name)][name] += 1
    expected = {
        c: (len(v), sorted(v), sum(v.values())) for c, v in groups.items() if len(v) >= 2
    }
    got = {
        r.canonical: (r.spellings, list(r.variants), r.rows)
        for r in sk.sku_name_variants(load_entries(spark, data_dir(scale))).collect()
    }
    assert got == expected
    assert expected, "the table is expected to hold name variants"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_skus_by_value_canonical(spark, scale):
    pdf = _entries_pdf(scale)
    names = pdf[pdf.SKU_NAME.notna()].copy()
    names["canonical"] = names.SKU_NAME.map(_canon)
    sums = names.groupby("canonical").TOTAL_VALUE_SOLD.sum(min_count=1)
    ordered = sorted(sums.items(), key=lambda kv: (math.isnan(kv[1]), -kv[1] if not math.isnan(kv[1]) else 0, kv[0]))
    expected = [(c, None if math.isnan(v) else v) for c, v in ordered[:10]]
    got = [tuple(r) for r in sk.top_skus_by_value_canonical(load_entries(spark, data_dir(scale))).collect()]
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        assert math.isclose(g[1], e[1], rel_tol=1e-9)


def test_canonical_laws(spark):
    # Made-up names: the same product written with other case, blanks and
    # composition (e with a combining accent) must merge.
    rows = [
        (1, 1.0, "A", 1, "c", "n", "Brisé Soap", 1.0, 10.0, "2/3/2025 6:00", "2/3/2025 6:10"),
        (2, 1.0, "A", 1, "c", "n", " brisé   soap ", 1.0, 5.0, "2/3/2025 6:00", "2/3/2025 6:10"),
        (3, 1.0, "A", 1, "c", "n", "Tea", 1.0, 7.0, "2/3/2025 6:00", "2/3/2025 6:10"),
    ]
    from fieldtally.schema import ENTRY_SCHEMA

    df = spark.createDataFrame(rows, ENTRY_SCHEMA)
    got = [tuple(r) for r in sk.top_skus_by_value_canonical(df).collect()]
    assert got == [("BRISÉ SOAP", 15.0), ("TEA", 7.0)]


def _baskets(pdf):
    t = pdf[pdf.CHECKIN_TIME.notna() & pdf.SKU_NAME.notna() & (pdf.TOTAL_VALUE_SOLD > 0)].copy()
    t["tin"] = pd.to_datetime(t.CHECKIN_TIME, format="%m/%d/%Y %H:%M")
    t["tout"] = pd.to_datetime(t.CHECKOUT_TIME, format="%m/%d/%Y %H:%M")
    key = t[["SALES_REP_ID", "CUSTOMER_ID", "tin", "tout"]].astype(str).agg("|".join, axis=1)
    return [sorted(set(g)) for _, g in t.groupby(key).SKU_NAME]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_sku_association_rules(spark, scale):
    baskets = _baskets(_entries_pdf(scale))
    n = len(baskets)
    counts = collections.Counter()
    for b in baskets:
        for k in (1, 2, 3):
            for s in itertools.combinations(b, k):
                counts[s] += 1
    frequent = {s: c for s, c in counts.items() if c / n >= 0.001}
    expected = {}
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / frequent[x]
            if conf >= 0.2:
                expected[(x, y)] = (c / n, conf, conf / (frequent[(y,)] / n))
    got = {
        (tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
        for r in sk.sku_association_rules(load_entries(spark, data_dir(scale))).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        for a, b in zip(got[k], v):
            assert math.isclose(a, b, rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_territory_components(spark, scale):
    pdf = _entries_pdf(scale)
    t = pdf[pdf.CHECKIN_TIME.notna() & pdf.SALES_REP_ID.notna() & pdf.CUSTOMER_ID.notna()].copy()
    t["tin"] = pd.to_datetime(t.CHECKIN_TIME, format="%m/%d/%Y %H:%M")
    t["tout"] = pd.to_datetime(t.CHECKOUT_TIME, format="%m/%d/%Y %H:%M")
    visits = t.drop_duplicates(["SALES_REP_ID", "CUSTOMER_ID", "tin", "tout"])
    pair = visits.groupby(["SALES_REP_ID", "CUSTOMER_ID"]).size().reset_index(name="v")
    reps_per_customer = pair.groupby("CUSTOMER_ID").size()
    hubs = set(reps_per_customer[reps_per_customer > 50].index)
    links = pair[(pair.v >= 3) & ~pair.CUSTOMER_ID.isin(hubs)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, c in zip(links.SALES_REP_ID, links.CUSTOMER_ID):
        parent[find(("r", r))] = find(("c", c))
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        cs = [n[1] for n in nodes if n[0] == "c"]
        rs = [n for n in nodes if n[0] == "r"]
        for c in cs:
            expected[int(c)] = (int(min(cs)), len(rs), len(cs))
    got = {
        r.CUSTOMER_ID: (r.component, r.component_reps, r.component_customers)
        for r in cu.customer_territory_components(load_entries(spark, data_dir(scale))).collect()
    }
    assert got == expected
