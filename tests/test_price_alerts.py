"""Price alerts: final results, restarts, and hand-worked prices."""

import datetime
import os

import pytest

from fieldtally.schema import ENTRY_SCHEMA, FEED_SCHEMA
from fieldtally.sources import load_entries
from fieldtally.streaming import price_alerts as pa
from fieldtally.streaming.feed import read_feed_stream
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result
from tests.test_streaming_feed import _split_feed


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_alerts_appear_while_running_and_survive_a_stop(spark, tmp_path, monkeypatch, scale):
    base, source, out = data_dir(scale), str(tmp_path / "feed"), str(tmp_path / "out")
    _split_feed(base, source, 4)
    entries = load_entries(spark, base)
    write, seen = pa.write_batch_once, []

    def stop_after_writing(batch, root, batch_id):
        write(batch, root, batch_id)
        seen.append(pa.price_alerts(spark, out).count())
        if len(seen) == 2:
            raise RuntimeError("stopped before the batch is committed")

    monkeypatch.setattr(pa, "write_batch_once", stop_after_writing)
    with pytest.raises(Exception, match="stopped before"):
        pa.stream_price_alerts(read_feed_stream(spark, source, 1), entries, out)
    assert 0 < seen[0] <= seen[1]
    got = pa.stream_price_alerts(read_feed_stream(spark, source, 1), entries, out)
    assert len(seen) == 5, "the stopped batch runs again"
    assert_same_rows(got, duckdb_result(base, pa.STREAM_PRICE_ALERTS_SQL))


def test_spellings_retries_and_corrections(spark, tmp_path):
    """Made-up entries: the usual price of soap is 10, from four lines."""

    def entry(i, sku, units, value):
        return (i, 1.0, "Rep", 1, "C", "Shop", sku, units, value, "2/3/2025 9:00", "2/3/2025 9:10")

    prices = [("Café soap", 1.0, 8.0), ("CAFÉ soap ", 2.0, 18.0), ("café  soap", 1.0, 11.0), ("Café soap", 1.0, 99.0)]
    history = spark.createDataFrame([entry(i, *p) for i, p in enumerate(prices)], ENTRY_SCHEMA)
    received = datetime.datetime(2025, 2, 3, 10)
    sent = [
        (1, entry(1, " café soap", 1.0, 20.0)),  # exactly twice the usual price
        (1, entry(2, "café SOAP", 1.0, 20.5)), (2, entry(3, "Café soap", 2.0, 9.9)), (2, entry(4, "Tea", 1.0, 900.0)),
        (3, entry(2, "Café soap", 1.0, 30.0)), (3, entry(5, "Café soap", -1.0, -90.0)), (3, entry(6, None, 1.0, 9.0)),
    ]
    rows = [(upload, "phone", received, *e) for upload, e in sent]
    for k, part in enumerate([rows, rows[:3]]):  # the second file is a retry
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
    source = tmp_path / "feed"
    source.mkdir()
    for k in (0, 1):
        for name in os.listdir(tmp_path / f"part{k}"):
            if name.startswith("part-"):
                os.link(tmp_path / f"part{k}" / name, source / f"{k}-{name}")
    got = pa.stream_price_alerts(read_feed_stream(spark, str(source), 1), history, str(tmp_path / "out")).collect()
    assert sorted((r.upload_id, r.ENTRY_ID, r.sku, r.price, r.usual_price) for r in got) == [
        (1, 2, "CAFÉ SOAP", 20.5, 10.0), (2, 3, "CAFÉ SOAP", 4.95, 10.0), (3, 2, "CAFÉ SOAP", 30.0, 10.0),
    ]
