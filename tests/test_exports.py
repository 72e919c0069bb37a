"""Batch exports: files written, read back and compared with the reports."""

import csv
import glob
import io
import os
import xml.etree.ElementTree as ET
import zipfile

from fieldtally.plans import exports
from fieldtally.sinks.csv_report import plain_decimal
from fieldtally.sinks.versioned import current_path
from fieldtally.sources import load_entries
from tests.conftest import data_dir

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _read_csv_folder(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    rows = []
    for p in parts:
        with open(p, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.reader(fh)))
    return rows


def test_leaderboard_export_writes_nine_ordered_files(spark, tmp_path):
    entries = load_entries(spark, data_dir("sf0.01"))
    out = str(tmp_path / "boards")
    exports.leaderboard_export(entries.limit(0), out)
    manifest = {r.report: r.rows for r in exports.leaderboard_export(entries, out).collect()}
    assert list(manifest) == [name for name, _ in exports.LEADERBOARD_OUTPUTS]
    for name, report in exports.LEADERBOARD_OUTPUTS:
        rows = _read_csv_folder(current_path(spark, os.path.join(out, name)))
        expected = report(entries, 10)
        assert rows[0] == expected.columns
        assert len(rows) - 1 == manifest[name] == expected.count()
        body = rows[1:]
        for text_row, row in zip(body, expected.collect()):
            for text, value in zip(text_row, row):
                if value is None:
                    assert text == ""
                elif isinstance(value, float):
                    assert "E" not in text and float(text) == value
                else:
                    assert text == str(value)


def test_plain_decimal_has_no_exponent(spark):
    df = spark.createDataFrame([(16605358.0,), (0.5,), (-24.0,), (12345678901234.5,), (None,)], "x double")
    got = [r[0] for r in df.select(plain_decimal(df.x)).collect()]
    assert got == ["16605358.0", "0.5", "-24.0", "12345678901234.5", None]


def test_rep_workbook_export_sheets(spark, tmp_path):
    entries = load_entries(spark, data_dir("sf0.01"))
    out = str(tmp_path / "books")
    written = exports.rep_workbook_export(entries, out).collect()
    assert len(written) == 3
    for w in written:
        with zipfile.ZipFile(os.path.join(out, w.file_name)) as z:
            book = ET.fromstring(z.read("xl/workbook.xml"))
            names = [s.get("name") for s in book.find("m:sheets", NS)]
            assert names == ["Day_wise_Transactions", "Summary_Report"]
            for i, (expected_rows, first) in enumerate(
                [(w.transaction_rows, "Date"), (w.summary_rows, "Date")], start=1
            ):
                sheet = ET.fromstring(z.read(f"xl/worksheets/sheet{i}.xml"))
                rows = sheet.find("m:sheetData", NS).findall("m:row", NS)
                assert len(rows) == expected_rows + 1
                header_cell = rows[0].find("m:c", NS).find("m:is/m:t", NS)
                assert header_cell.text == first
                if len(rows) > 1:
                    date_cell = rows[1].find("m:c", NS)
                    assert date_cell.get("s") == "1"


def test_missing_input_stops_the_job(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        exports.leaderboard_export(load_entries(spark, str(tmp_path / "nowhere")), str(tmp_path / "out"))


def test_rep_without_rows_gets_header_only_sheets(spark, tmp_path):
    from fieldtally.schema import ENTRY_SCHEMA

    # Made-up rows: rep 2 ranks but has no check-in, so both its sheets stay empty.
    data = [
        (1, 1.0, "A", 1, "c", "n", "Soap", 1.0, 10.0, "3/1/2024 9:00", "3/1/2024 9:10"),
        (2, 2.0, "B", 1, "c", "n", "Soap", 1.0, 5.0, None, None),
    ]
    entries = spark.createDataFrame(data, ENTRY_SCHEMA)
    out = str(tmp_path / "books")
    written = {w.rank: w for w in exports.rep_workbook_export(entries, out).collect()}
    assert (written[2].transaction_rows, written[2].summary_rows) == (0, 0)
    with zipfile.ZipFile(os.path.join(out, written[2].file_name)) as z:
        for i in (1, 2):
            sheet = ET.fromstring(z.read(f"xl/worksheets/sheet{i}.xml"))
            assert len(sheet.find("m:sheetData", NS).findall("m:row", NS)) == 1
    manifest = {m.rank: m for m in exports.rep_report_export(entries, str(tmp_path / "reps")).collect()}
    assert (manifest[2].transaction_rows, manifest[2].summary_rows) == (0, 0)
    for table in ("transactions", "summary"):
        folder = tmp_path / "reps" / table / f"report={manifest[2].report}"
        lines = [line for part in folder.glob("*.csv") for line in part.read_text().splitlines()]
        assert len(lines) == 1 and lines[0].count(",") > 3
