"""The nightly refresh against a plain-Python merge."""

import datetime
from collections import defaultdict

import pytest

from fieldtally.plans import refresh
from fieldtally.schema import ENTRY_COLUMNS, EXPORT_LINE_SCHEMA, FEED_SCHEMA, ENTRY_SCHEMA
from fieldtally.sinks.versioned import read_current

AT = ENTRY_COLUMNS.index


def _typed(record):
    numbers = {"ENTRY_ID": int, "CUSTOMER_ID": int, "SALES_REP_ID": float, "UNIT_SOLD": float, "TOTAL_VALUE_SOLD": float}
    return tuple(None if record[c] is None else numbers.get(c, str)(record[c]) for c in ENTRY_COLUMNS)


def _totals(rows):
    days = defaultdict(list)
    for row in rows:
        if row[AT("SALES_REP_ID")] is not None and row[AT("CHECKIN_TIME")] is not None:
            day = datetime.datetime.strptime(row[AT("CHECKIN_TIME")], "%m/%d/%Y %H:%M").date()
            days[row[AT("SALES_REP_ID")], day].append(row[AT("TOTAL_VALUE_SOLD")])
    return {k: (len(v), None if all(x is None for x in v) else sum(x for x in v if x is not None)) for k, v in days.items()}


def _night(spark, entries=(), uploads=(), lines=()):
    """Made-up tables from (id, value), (id, value, hour, upload_id) and
    (file, hour, line number, text) rows."""
    def entry(i, value):
        return (i, 7.0, "Rep", 1, "C", "Shop", "Soap", 1.0, value, "2/3/2025 9:00", "2/3/2025 9:10")

    def at(hour):
        return datetime.datetime(2025, 2, 4, hour)

    return (
        spark.createDataFrame([entry(*e) for e in entries], ENTRY_SCHEMA),
        spark.createDataFrame([(f, at(h), n, t) for f, h, n, t in lines], EXPORT_LINE_SCHEMA),
        spark.createDataFrame([(u, "phone", at(h), *entry(i, v)) for i, v, h, u in uploads], FEED_SCHEMA),
    )


def test_ties_and_late_older_versions(spark, tmp_path):
    head = ",".join(ENTRY_COLUMNS)

    def line(i, value):
        return f"{i},7.0,Rep,1,C,Shop,Soap,1,{value},2/3/2025 9:00,2/3/2025 9:10"

    history, lines, feed = _night(
        spark,
        entries=[(1, 10.0), (1, 10.0), (2, 20.0), (None, 5.0), (3, 30.0)],
        uploads=[(1, 11.0, 8, 4), (1, 12.0, 8, 5), (1, 12.0, 8, 5), (4, 40.0, 6, 6)],
        lines=[("a.csv", 8, 1, head), ("a.csv", 8, 2, line(1, 13)), ("b.csv", 7, 1, head),
               ("b.csv", 7, 2, line(2, 21)), ("b.csv", 7, 3, line(2, 22)), ("b.csv", 7, 4, line("x", 1))],
    )
    changes = refresh.refresh_history(history, lines, feed, str(tmp_path)).collect()
    assert [tuple(r)[2:] for r in changes] == [(5, 5, 75.0, 5.0 + 30.0 + 12.0 + 22.0 + 40.0)]
    table = read_current(spark, f"{tmp_path}/entries")
    assert sorted((r.ENTRY_ID or 0, r.TOTAL_VALUE_SOLD) for r in table.collect()) == [
        (0, 5.0), (1, 12.0), (2, 22.0), (3, 30.0), (4, 40.0),
    ]
    _, lines, feed = _night(spark, uploads=[(4, 1.0, 5, 9), (2, 23.0, 9, 9)])
    changes = refresh.refresh_history(table, lines, feed, str(tmp_path)).collect()
    assert [tuple(r)[2:] for r in changes] == [(5, 5, 109.0, 110.0)]
