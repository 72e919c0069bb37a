"""CSV in and out: headers bound file by file, reports replaced, digits kept."""

import csv
import random
import struct

import pytest

from fieldtally.plans import sql_reports as sr
from fieldtally.schema import ENTRY_COLUMNS, ENTRY_SCHEMA
from fieldtally.sinks import csv_report as cr
from fieldtally.sinks.versioned import current_path
from fieldtally.sources import load_entries, read_entries_csv
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result

VALUES = {
    "ENTRY_ID": 7, "SALES_REP_ID": 663.0, "SALES_REP": " ", "CUSTOMER_ID": 5, "CUSTOMER_CODE": None,
    "CUSTOMER_NAME": 'a "b", \\c\nd' + "é" * 70000, "SKU_NAME": "Soap ", "UNIT_SOLD": 0.1, "TOTAL_VALUE_SOLD": 1e-7,
    "CHECKIN_TIME": "2/3/2025 9:00", "CHECKOUT_TIME": None,
}


def _write(path, columns, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, **{"lineterminator": "\n", **options})
        writer.writerow(columns)
        writer.writerows([r.get(c) for c in columns] for r in rows)


def test_columns_bind_by_each_files_own_header(spark, tmp_path):
    """Made-up files in different layouts."""
    (tmp_path / "deeper").mkdir()
    _write(tmp_path / "a.csv", ENTRY_COLUMNS, [VALUES, VALUES])
    _write(tmp_path / "deeper/b.csv", [*ENTRY_COLUMNS[::-1], "APP_VERSION"], [VALUES], quoting=csv.QUOTE_ALL)
    _write(tmp_path / "c.csv", ENTRY_COLUMNS[3:] + ENTRY_COLUMNS[:3], [{**VALUES, "CUSTOMER_NAME": "x"}], lineterminator="\r\n")
    _write(tmp_path / "header.csv", ENTRY_COLUMNS, [])
    (tmp_path / "empty.csv").write_text("")
    got = read_entries_csv(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got if r.CUSTOMER_NAME != "x"] == [tuple(VALUES.values())] * 3
    assert [r.CHECKOUT_TIME for r in got if r.CUSTOMER_NAME == "x"] == [None]
    assert len(got) == 4


def test_wrong_files_stop_the_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_entries_csv(spark, str(tmp_path / "nothing"))
    _write(tmp_path / "a.csv", ENTRY_COLUMNS, [{**VALUES, "UNIT_SOLD": "two"}])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_entries_csv(spark, str(tmp_path)).collect()
    _write(tmp_path / "b.csv", ENTRY_COLUMNS[1:], [VALUES])
    with pytest.raises(ValueError, match="ENTRY_ID"):
        read_entries_csv(spark, str(tmp_path))


def test_numbers_keep_all_digits_without_exponent(spark):
    rng = random.Random(1)
    values = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(2000)]
    values = [v for v in values if v == v and abs(v) < 1e300] + [0.0, 1e7, 1.5e7, 1e22, 1e-3, 1.2e-5, 12345678.125, 0.1, -3e-10]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(cr.plain_decimal(df.x)).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t or t.endswith(".") for t in texts)


def test_a_report_replaces_the_earlier_one(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path)
    entries = load_entries(spark, base)
    first = sr.save_sql_report(spark, entries, sr.VALUE_BY_REP_AND_SKU, "mine", out)
    assert_same_rows(first, duckdb_result(base, sr.VALUE_BY_REP_AND_SKU), ordered=True)
    again = sr.save_sql_report(spark, entries, "SELECT 'a ,\"b' AS t, CAST(NULL AS INT) AS n", "mine", out)
    assert [tuple(r) for r in again.collect()] == [('a ,"b', None)]
    assert cr.read_published_csv(spark, f"{out}/mine", again.schema).collect() == again.collect()
    none = sr.save_sql_report(spark, entries, "SELECT ENTRY_ID FROM field_entries WHERE false ORDER BY 1", "mine", out)
    assert none.collect() == []
    assert [r.value for r in spark.read.text(current_path(spark, f"{out}/mine")).collect()] == ["ENTRY_ID"]
    with pytest.raises(ValueError):
        sr.save_sql_report(spark, entries, "SELECT 1", "../x", out)


def test_no_files_give_an_empty_table(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert read_entries_csv(spark, str(tmp_path)).schema == ENTRY_SCHEMA
