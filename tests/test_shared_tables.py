"""The sales cube, weights and volumes, and the copy without names, each
against plain Python."""

import datetime
import itertools
import re
from collections import defaultdict

import pytest

from fieldtally.functions.canonical import canonical_text
from fieldtally.plans.cube import LEVEL, read_cube, sales_cube
from fieldtally.plans.packs import pack_size, sku_weight_and_volume
from fieldtally.plans.sharing import shareable_history
from fieldtally.schema import ENTRY_SCHEMA, VISIT_SCHEMA
from fieldtally.sources import load_entries, load_visits
from tests.conftest import data_dir

KEY = b"a key made up for these tests"


def _month(text):
    return text and datetime.datetime.strptime(text, "%m/%d/%Y %H:%M").date().replace(day=1)


def _total(values):
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values), abs=1e-6) if values else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_matches_plain_python(spark, tmp_path, scale):
    entries = load_entries(spark, data_dir(scale))
    groups = defaultdict(list)
    for r in entries.collect():
        values = (_month(r.CHECKIN_TIME), r.SALES_REP_ID, canonical_text(r.SKU_NAME))
        for level in itertools.product([False, True], repeat=3):
            groups[level + tuple(v if by else None for v, by in zip(values, level))].append(r)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in sales_cube(entries, str(tmp_path)).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        customers = {r.CUSTOMER_ID for r in rows} - {None}
        assert got[key] == (len(rows), len(customers), _total(r.UNIT_SOLD for r in rows), _total(r.TOTAL_VALUE_SOLD for r in rows))


def test_cube_levels_are_read_alone(spark, tmp_path):
    entries = load_entries(spark, data_dir("sf0.001"))
    sales_cube(entries, str(tmp_path))
    by_rep = read_cube(spark, str(tmp_path)).where("by_rep AND NOT by_month AND NOT by_sku")
    assert by_rep.count() == entries.select("SALES_REP_ID").distinct().count()
    scan = by_rep._jdf.queryExecution().executedPlan().toString()
    assert all(level in scan.split("PartitionFilters:")[1].split("]")[0] for level in LEVEL)
    assert sales_cube(entries.limit(0), str(tmp_path)).collect() == []


@pytest.mark.parametrize("name,measure,size", [
    ("SOAP 48 X 175GM", "kg", 8.4), ("OIL JERRY CAN 5LTX4(N)", "l", 20.0), ("50ML X 12 X 12", "l", 7.2), ("FLOUR 10 X 1KG", "kg", 10.0),
    ("PASTE 12 X 600 ML", "l", 7.2), ("1.5L*6", "l", 9.0), ("2 IN 1 SHAMPOO 200G", "kg", 0.2), ("24PCS X 200G, \"BUY 2\"", "kg", 0.2),
    ("5 GRAINS 2KG", "kg", 2.0), ("5LXTRA", None, None), ("10GRAM", None, None), ("2KG X 3L", None, None), ("2KG X 3L, 4L", "l", 4.0),
    ("1KG 500G", "kg", 1.0), ("BAR 12", None, None), ("", None, None), (None, None, None), ("6X2LT", "l", 12.0), ("3 L", "l", 3.0),
])
def test_pack_sizes(spark, name, measure, size):
    pack = spark.createDataFrame([(name,)], "name string").select(pack_size("name").alias("p")).first().p
    assert (pack and pack.measure, pack and pack.size) == (measure, size and pytest.approx(size))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amounts_match_plain_python(spark, scale):
    entries = load_entries(spark, data_dir(scale))
    groups = defaultdict(list)
    for r in entries.collect():
        if r.SKU_NAME is not None and r.UNIT_SOLD is not None and r.CHECKIN_TIME is not None:
            groups[canonical_text(r.SKU_NAME), _month(r.CHECKIN_TIME)].append(r)
    got = {(r.sku, r.month): r for r in sku_weight_and_volume(entries).collect()}
    assert got.keys() == groups.keys()
    for (sku, month), rows in groups.items():
        r = got[sku, month]
        # The names of these tables hold one pack size, of one or two numbers.
        pack = re.search(r"(?:(\d+) ?X ?)?(\d+) ?(KG|GM|G|ML|LT)(?:X| X )?(\d+)?", sku)
        assert r.value == _total(x.TOTAL_VALUE_SOLD for x in rows)
        if not pack:
            assert (r.measure, r.amount, r.price) == (None, None, None)
            continue
        size = int(pack[1] or 1) * int(pack[2]) * int(pack[4] or 1) / (1 if pack[3] in ("KG", "LT") else 1000)
        assert r.measure == ("kg" if "G" in pack[3] else "l")
        assert r.amount == pytest.approx(size * sum(x.UNIT_SOLD for x in rows))
        assert r.price == (pytest.approx(r.value / r.amount) if r.amount and r.value is not None else None)


def _plain(row):
    return (row.UNIT_SOLD, row.TOTAL_VALUE_SOLD, row.CHECKIN_TIME, row.CHECKOUT_TIME)


def _order(rows):
    return sorted(rows, key=repr)


def test_copy_keeps_rows_and_equalities(spark, tmp_path):
    entries, visits = load_entries(spark, data_dir("odd")), load_visits(spark, data_dir("odd"))
    got = shareable_history(entries, visits, KEY, str(tmp_path)).collect()
    assert _order((r.source, r.row_id, r.SKU_NAME, *_plain(r)) for r in got) == _order(
        [("field_entries", r.ENTRY_ID, r.SKU_NAME, *_plain(r)) for r in entries.collect()]
        + [("visit_archive", r.VISIT_ID, None, *_plain(r)) for r in visits.collect()]
    )
    again = shareable_history(visits=visits, entries=entries.limit(0), key=KEY, table_dir=str(tmp_path / "again")).collect()
    other = shareable_history(entries, visits, KEY[::-1], str(tmp_path / "other")).collect()
    for kind, column in (("rep_token", "SALES_REP_ID"), ("customer_token", "CUSTOMER_ID")):
        ids = {r.VISIT_ID: r[column] for r in visits.collect()}
        pairs = {(ids[r.row_id], r[kind]) for r in [*got, *again] if r.source == "visit_archive"}
        assert len(pairs) == len({i for i, _ in pairs}) == len({t for _, t in pairs})
        assert all((i is None) == (t is None) for i, t in pairs)
        known = {i for r in entries.select(column).distinct().collect() for i in r} | set(ids.values())
        assert len({r[kind] for r in got}) == len(known)
        assert {r[kind] for r in got} & {r[kind] for r in other} <= {None}


def test_copy_of_odd_ids(spark, tmp_path):
    """Made-up rows: equal ids written as 0.0 and -0.0, and no ids at all."""
    entries = spark.createDataFrame([(1, i, "Ann", 7, "C7", "Shop", "Tea", None, None, None, None) for i in (0.0, -0.0, None)], ENTRY_SCHEMA)
    visits = spark.createDataFrame([(1, None, None, None, None, None, None), (2, 7.0, None, None, None, None, None)], VISIT_SCHEMA)
    got = shareable_history(entries, visits, KEY, str(tmp_path)).collect()
    reps = [r.rep_token for r in got if r.source == "field_entries"]
    assert len(set(reps)) == 2 and reps.count(None) == 1
    assert {r.rep_token for r in got if r.row_id == 2} != {r.customer_token for r in got if r.source == "field_entries"}
    with pytest.raises(ValueError):
        shareable_history(entries, visits, b"short", str(tmp_path))


def test_key_is_not_in_the_plan(spark):
    from fieldtally.plans.sharing import without_names

    copy = without_names(load_entries(spark, data_dir("odd")), load_visits(spark, data_dir("odd")), KEY)
    plan = copy._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex().upper() not in plan.upper()
