"""Streaming jobs over the device feed: final results, and restarts."""

import os

import duckdb
import pytest

from fieldtally.streaming import feed as fd
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_result

JOBS = [
    (fd.feed_stream_ingest, fd.FEED_STREAM_INGEST_SQL),
    (fd.feed_late_uploads, fd.FEED_LATE_UPLOADS_SQL),
    (fd.stream_rep_value_totals, fd.STREAM_REP_VALUE_TOTALS_SQL),
    (fd.stream_sku_totals, fd.STREAM_SKU_TOTALS_SQL),
    (fd.stream_top_reps_by_value, fd.STREAM_TOP_REPS_BY_VALUE_SQL),
    (fd.stream_rep_daily_value, fd.STREAM_REP_DAILY_VALUE_SQL),
    (fd.stream_device_upload_stats, fd.STREAM_DEVICE_UPLOAD_STATS_SQL),
    (fd.stream_hourly_arrivals, fd.STREAM_HOURLY_ARRIVALS_SQL),
]


def _split_feed(base, folder, parts):
    """Write the feed as ``parts`` files in arrival order (one per trigger)."""
    os.makedirs(folder)
    con = duckdb.connect()
    src = os.path.join(base, "entry_feed.parquet")
    n = con.execute(f"SELECT COUNT(*) FROM '{src}'").fetchone()[0]
    size = n // parts + 1
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM '{src}' ORDER BY received_at, upload_id, ENTRY_ID LIMIT {size} OFFSET {i * size})"
            f" TO '{folder}/part-{i:03d}.parquet' (FORMAT PARQUET)"
        )
    return [f"{folder}/part-{i:03d}.parquet" for i in range(parts)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stream_final_result_over_micro_batches(spark, tmp_path, job, sql):
    base = data_dir("odd")
    source = str(tmp_path / "feed")
    _split_feed(base, source, 4)
    stream = fd.read_feed_stream(spark, source, max_files_per_trigger=1)
    got = job(stream, str(tmp_path / "out"))
    assert_same_rows(got, duckdb_result(base, sql))


@pytest.mark.parametrize("job,sql", JOBS[:3] + JOBS[5:6], ids=[j[0].__name__ for j in JOBS[:3] + JOBS[5:6]])
def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path, job, sql):
    base = data_dir("sf0.01")
    staged = str(tmp_path / "staged")
    files = _split_feed(base, staged, 4)
    source = tmp_path / "feed"
    source.mkdir()
    out = str(tmp_path / "out")
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    job(fd.read_feed_stream(spark, str(source), max_files_per_trigger=1), out)
    for f in files[2:]:
        os.link(f, source / os.path.basename(f))
    got = job(fd.read_feed_stream(spark, str(source), max_files_per_trigger=1), out)
    assert_same_rows(got, duckdb_result(base, sql))


def test_closed_days_are_final_and_emitted_once(spark, tmp_path):
    from fieldtally.sinks.batches import read_batches

    base = data_dir("sf0.01")
    source = str(tmp_path / "feed")
    _split_feed(base, source, 6)
    out = str(tmp_path / "out")
    final = fd.stream_rep_daily_value(fd.read_feed_stream(spark, source, max_files_per_trigger=1), out)
    final_rows = {(r.SALES_REP_ID, r.Date): (r.value, r.entries, r.customers) for r in final.collect()}
    closed = read_batches(spark, f"{out}/closed", final.schema).collect()
    assert closed, "some days close before the feed ends"
    keys = [(r.SALES_REP_ID, r.Date) for r in closed]
    assert len(keys) == len(set(keys))
    for r in closed:
        assert final_rows[(r.SALES_REP_ID, r.Date)] == (r.value, r.entries, r.customers)


@pytest.mark.parametrize(
    "job,sql",
    [JOBS[0], JOBS[1], JOBS[2], JOBS[5], JOBS[6], JOBS[7]],
    ids=["ingest", "late", "rep_totals", "daily", "devices", "hourly"],
)
def test_compacted_logs_give_the_same_result(spark, tmp_path, monkeypatch, job, sql):
    monkeypatch.setattr(fd, "COMPACT_EVERY", 2)
    base = data_dir("odd")
    source = str(tmp_path / "feed")
    _split_feed(base, source, 5)
    out = str(tmp_path / "out")
    got = job(fd.read_feed_stream(spark, source, max_files_per_trigger=1), out)
    logs = {fd.feed_late_uploads: "late", fd.stream_rep_daily_value: "changes", fd.stream_rep_value_totals: "entries"}
    assert os.path.isdir(os.path.join(out, logs.get(job, "updates"), "_base"))
    assert_same_rows(got, duckdb_result(base, sql))


@pytest.mark.parametrize("job,sql", [JOBS[2], JOBS[3], JOBS[4], JOBS[5]], ids=["rep", "sku", "top", "daily"])
def test_stop_between_compaction_and_publishing(spark, tmp_path, monkeypatch, job, sql):
    """The batch that compacts the logs stops before its totals are out."""
    monkeypatch.setattr(fd, "COMPACT_EVERY", 2)
    base, source, out = data_dir("sf0.01"), str(tmp_path / "feed"), str(tmp_path / "out")
    _split_feed(base, source, 6)
    sums, calls = fd._signed_sums, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 5:
            raise RuntimeError("stopped after compaction")
        return sums(*args)

    monkeypatch.setattr(fd, "_signed_sums", stop_once)
    with pytest.raises(Exception, match="stopped after"):
        job(fd.read_feed_stream(spark, source, max_files_per_trigger=1), out)
    assert os.path.isdir(os.path.join(out, "entries", "_base"))
    assert_same_rows(job(fd.read_feed_stream(spark, source, max_files_per_trigger=1), out), duckdb_result(base, sql))
