"""A twelve-row table of awkward entries, read from CSV, with every core
report's expected rows worked out by hand.

The rows are made up for the test.  Row 10's rep name is one space; row 6
crosses the night the clocks change in New York, so the reports run with
that session time zone to show they do not depend on it.
"""

import datetime

import pytest

from fieldtally.plans import leaderboards as lb
from fieldtally.sources import read_entries_csv

CSV_TEXT = """ENTRY_ID,SALES_REP_ID,SALES_REP,CUSTOMER_ID,CUSTOMER_CODE,CUSTOMER_NAME,SKU_NAME,UNIT_SOLD,TOTAL_VALUE_SOLD,CHECKIN_TIME,CHECKOUT_TIME
1,1.0,REP ONE,10,C10,Shop A,Soap,2.0,100.0,3/1/2024 9:00,3/1/2024 9:30
2,1.0,REP ONE,10,C10,Shop A,"Oil, 5L",3.0,200.0,3/1/2024 9:00,3/1/2024 9:30
3,1.0,REP ONE,11,C11,Shop B,,,,3/1/2024 10:00,3/1/2024 10:10
4,1.0,REP ONE,12,C12,Shop C,Soap,1.0,50.0,3/2/2024 23:50,3/3/2024 0:10
5,1.0,REP ONE,11,C11,Shop B,,,,3/4/2024 8:00,
6,2.0,REP/TWO,10,C10,Shop A,Soap,200.0,201.0,03/10/2024 01:30,03/10/2024 03:30
7,2.0,REP/TWO,11,C11,Shop B,Gel,0.0,0.0,3/10/2024 12:00,3/10/2024 11:55
8,2.0,REP/TWO,12,C12,Shop C,Gel,-1.0,-20.0,3/11/2024 9:00,3/11/2024 9:15
9,2.0,REP/TWO,12,C12,Shop C,Gel,4.0,80.0,,
10,3.0, ,13,C13,Shop D,Rice,10.0,12000000.0,3/1/2024 9:00,3/1/2024 10:00
11,,,13,C13,Shop D,Rice,1.0,500.0,3/1/2024 9:00,3/1/2024 9:05
12,4.0,REP FOUR,,,,Tea,5.0,261.0,3/5/2024 9:00,3/5/2024 9:45
"""


@pytest.fixture(scope="module")
def entries(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "entries.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield read_entries_csv(spark, str(path)).cache()
    spark.conf.set("spark.sql.session.timeZone", previous)


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(day, month=3):
    return datetime.date(2024, month, day)


def test_csv_source_keeps_text(entries):
    got = {r.ENTRY_ID: r for r in entries.collect()}
    assert got[2].SKU_NAME == "Oil, 5L"
    assert got[10].SALES_REP == " "
    assert got[11].SALES_REP_ID is None and got[3].SKU_NAME is None
    assert got[10].TOTAL_VALUE_SOLD == 12000000.0


def test_sku_leaderboards(entries):
    assert rows(lb.top_skus_by_quantity(entries)) == [
        ("Soap", 203.0), ("Rice", 11.0), ("Tea", 5.0), ("Gel", 3.0), ("Oil, 5L", 3.0), (None, None)
    ]
    assert rows(lb.top_skus_by_value(entries)) == [
        ("Rice", 12000500.0), ("Soap", 351.0), ("Tea", 261.0), ("Oil, 5L", 200.0), ("Gel", 60.0), (None, None)
    ]
    assert rows(lb.bottom_skus_by_quantity(entries)) == [
        ("Gel", 3.0), ("Oil, 5L", 3.0), ("Tea", 5.0), ("Rice", 11.0), ("Soap", 203.0), (None, None)
    ]
    assert rows(lb.bottom_skus_by_value(entries)) == [
        ("Gel", 60.0), ("Oil, 5L", 200.0), ("Tea", 261.0), ("Soap", 351.0), ("Rice", 12000500.0), (None, None)
    ]


def test_customer_and_rep_leaderboards(entries):
    assert rows(lb.top_customers_by_value(entries)) == [
        (13, 12000500.0), (10, 501.0), (None, 261.0), (12, 110.0), (11, 0.0)
    ]
    assert rows(lb.top_reps_by_value(entries)) == [
        (3.0, 12000000.0), (None, 500.0), (1.0, 350.0), (2.0, 261.0), (4.0, 261.0)
    ]
    assert rows(lb.top_reps_by_time(entries)) == [(2.0, 7800.0), (1.0, 5400.0), (3.0, 3600.0), (4.0, 2700.0)]
    assert rows(lb.dataset_overview(entries)) == [(10, 4, 4)]


def test_csv_columns_bind_by_header_name(spark, tmp_path):
    # Made-up file with the columns in another order.
    text = (
        "TOTAL_VALUE_SOLD,SALES_REP,ENTRY_ID,SALES_REP_ID,CUSTOMER_ID,CUSTOMER_CODE,CUSTOMER_NAME,SKU_NAME,"
        "UNIT_SOLD,CHECKIN_TIME,CHECKOUT_TIME\n"
        "663.5,REP A,7,663.0,5,C5,Shop,Soap,2.0,3/1/2024 9:00,3/1/2024 9:30\n"
    )
    path = tmp_path / "reordered.csv"
    path.write_text(text, encoding="utf-8")
    row = read_entries_csv(spark, str(path)).first()
    assert (row.ENTRY_ID, row.SALES_REP_ID, row.SALES_REP, row.TOTAL_VALUE_SOLD) == (7, 663.0, "REP A", 663.5)


def test_malformed_time_is_an_error(spark):
    from fieldtally.schema import ENTRY_SCHEMA

    # Made-up row whose check-in text is not a time.
    data = [(1, 1.0, "A", 1, "c", "n", "Soap", 1.0, 5.0, "yesterday", "3/1/2024 9:10")]
    df = spark.createDataFrame(data, ENTRY_SCHEMA)
    with pytest.raises(Exception):
        lb.top_reps_by_time(df).collect()
