"""Streaming jobs over the device feed.

Phones upload the entries of a visit; an upload may be retried (identical
rows) and an entry may be sent again later with a corrected value.  The
latest version of an entry is the one with the greatest ``received_at``,
ties to the greater ``upload_id``.

Two building blocks serve all jobs:

* ``latest_versions`` keeps the latest version per ENTRY_ID with a streaming
  ``max_by`` aggregation (JVM state, checkpointed) in update mode;
* ``version_deltas`` turns each micro-batch of them into signed rows: -1 for
  a version that is replaced, +1 for its replacement.  Sums over these rows
  are the totals of the current versions, so corrected values are retracted.

Every job checkpoints to ``<out_dir>/_checkpoint`` and writes through
idempotent batch folders, so a stop and restart neither loses nor doubles
an upload.  ``trigger`` defaults to ``availableNow`` (process what is there,
then stop); pass ``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.functions import parse_visit_time_strict
from fieldtally.functions.times import seconds_between
from fieldtally.schema import ENTRY_COLUMNS, FEED_SCHEMA
from fieldtally.sinks.batches import compact_batches, latest_per_key, read_batches, write_batch_once
from fieldtally.sinks.versioned import current_version, has_version, read_current, read_version, write_new_version

LATE_AFTER_HOURS = 48
# Micro-batches between compactions of a job's logs.
COMPACT_EVERY = 50
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files (a folder or a glob), with its
    declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def delay_hours() -> Column:
    """Hours from the zone-less check-in to ``received_at`` (NULL if the
    check-in does not parse)."""
    checkin = parse_visit_time_strict(F.col("CHECKIN_TIME"))
    return seconds_between(checkin, F.col("received_at")) / F.lit(3600.0)


def is_late() -> Column:
    """True when the entry arrived more than 48 hours after its check-in."""
    return F.coalesce(delay_hours() > F.lit(float(LATE_AFTER_HOURS)), F.lit(False))


def is_on_time() -> Column:
    """True when the check-in parses and the entry arrived within 48 hours."""
    return F.coalesce(delay_hours() <= F.lit(float(LATE_AFTER_HOURS)), F.lit(False))


def _start(df: DataFrame, out_dir: str, mode: str, handler, trigger: dict | None):
    def handle_once_computed(batch: DataFrame, batch_id: int) -> None:
        # Handlers use a batch several times; its stateful steps run once.
        # New columns drop the batch's sort order, which Spark can't cache;
        # their metadata keeps the optimizer from undoing that.
        batch = batch.select(*[F.col(c).alias(c, metadata={"batch": batch_id}) for c in batch.columns]).persist()
        try:
            # A handler skips what it wrote before a stop; the state must still advance.
            batch.count()
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
        .foreachBatch(handle_once_computed)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(df: DataFrame, out_dir: str, mode: str, handler, trigger: dict | None = None) -> None:
    """Hand every micro-batch of ``df`` to ``handler`` (batch, batch id) until
    the trigger ends, with the checkpoint in ``out_dir``."""
    _run(_start(df, out_dir, mode, handler, trigger))


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --- latest version per entry ---------------------------------------------

def latest_versions(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest version of every ENTRY_ID, and whether
    rows of that entry arrived in an earlier micro-batch (``_seen_before``).

    ``current_timestamp()`` is the micro-batch's own time in a stream, so an
    entry whose first row is older than its last row was seen before.
    """
    order = F.struct("received_at", "upload_id")
    row = F.struct(*[c for c in FEED_COLUMNS if c != "ENTRY_ID"])
    grouped = feed.withColumn("_seen", F.current_timestamp()).groupBy("ENTRY_ID").agg(
        F.max_by(row, order).alias("v"), F.min("_seen").alias("_first"), F.max("_seen").alias("_last")
    )
    return grouped.select(
        "ENTRY_ID",
        *[F.col(f"v.{c}").alias(c) for c in FEED_COLUMNS if c != "ENTRY_ID"],
        (F.col("_first") < F.col("_last")).alias("_seen_before"),
    )


def feed_stream_ingest(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Keep the entry table (latest version per ENTRY_ID) from the feed stream.

    Each micro-batch's changed entries are written as an upsert batch; the
    table is the latest write per ENTRY_ID.
    """
    updates = f"{out_dir.rstrip('/')}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.drop("_seen_before").sortWithinPartitions("ENTRY_ID"), updates, batch_id)
        _maybe_compact(feed.sparkSession, updates, FEED_SCHEMA, batch_id, _latest_entry)

    _run(_start(latest_versions(feed), out_dir, "update", handle, trigger))
    return current_entries(feed.sparkSession, out_dir)


def _latest_entry(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["ENTRY_ID"])


def _maybe_compact(spark: SparkSession, root: str, schema: T.StructType, batch_id: int, merge) -> None:
    """Compact the batches before this one.  This one keeps its own number: if
    it runs again after a stop, it must still tell its rows from earlier ones."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        compact_batches(spark, root, schema, batch_id - 1, merge)


def current_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entry table kept by ``feed_stream_ingest`` in ``out_dir``."""
    updates = read_batches(spark, f"{out_dir.rstrip('/')}/updates", FEED_SCHEMA)
    latest = latest_per_key(updates, ["ENTRY_ID"])
    return latest.select("ENTRY_ID", "upload_id", "received_at", *[c for c in ENTRY_COLUMNS if c != "ENTRY_ID"])


# --- late uploads -----------------------------------------------------------

LATE_COLUMNS = ["upload_id", "ENTRY_ID", "device_id", "SALES_REP_ID", "received_at", "CHECKIN_TIME", "hours_late"]


def _late_rows(feed: DataFrame) -> DataFrame:
    return feed.where(is_late()).select(
        "upload_id", "ENTRY_ID", "device_id", "SALES_REP_ID", "received_at", "CHECKIN_TIME",
        delay_hours().alias("hours_late"),
    )


def feed_late_uploads(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Route entries that arrived more than 48 hours after check-in to their
    own table while the stream runs; one row per (upload_id, ENTRY_ID)."""
    target = f"{out_dir.rstrip('/')}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.dropDuplicates(["upload_id", "ENTRY_ID"]), target, batch_id)
        _maybe_compact(feed.sparkSession, target, _LATE_SCHEMA, batch_id, _distinct_late)

    _run(_start(_late_rows(feed), out_dir, "append", handle, trigger))
    return late_uploads_table(feed.sparkSession, out_dir)


def _distinct_late(rows: DataFrame) -> DataFrame:
    return rows.drop("_batch").dropDuplicates(["upload_id", "ENTRY_ID"])


_LATE_SCHEMA = T.StructType(
    [f for f in FEED_SCHEMA.fields if f.name in LATE_COLUMNS] + [T.StructField("hours_late", T.DoubleType())]
)


def late_uploads_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir.rstrip('/')}/late", _LATE_SCHEMA)
    return rows.dropDuplicates(["upload_id", "ENTRY_ID"]).select(*LATE_COLUMNS)


# --- signed version changes -------------------------------------------------

def version_deltas(batch: DataFrame, batch_id: int, log_root: str) -> DataFrame:
    """Signed rows for one micro-batch of ``latest_versions`` output: +1 for
    each entry's new latest version and -1 for the version it replaces.

    Replaced versions are looked up in ``log_root`` (this job's log of
    earlier batches' latest versions) only for entries seen before, which
    are few: a semi-join, with their range of ids pushed to the scan (ids
    grow in recording order, so old log files are skipped by their
    statistics).  The batch is then added to the log.
    """
    spark = batch.sparkSession
    current = batch.drop("_seen_before")
    seen_before = batch.where(F.col("_seen_before")).select("ENTRY_ID")
    deltas = current.withColumn("sign", F.lit(1))
    low, high = seen_before.agg(F.min("ENTRY_ID"), F.max("ENTRY_ID")).first()
    if low is not None:
        log = read_batches(spark, log_root, FEED_SCHEMA).where(F.col("_batch") < batch_id)
        in_range = log.where(F.col("ENTRY_ID").between(low, high))
        candidates = in_range.join(seen_before, "ENTRY_ID", "left_semi")
        previous = latest_per_key(candidates, ["ENTRY_ID"])
        deltas = deltas.unionByName(previous.select(*FEED_COLUMNS).withColumn("sign", F.lit(-1)))
    deltas = deltas.persist()
    deltas.count()
    write_batch_once(current.sortWithinPartitions("ENTRY_ID"), log_root, batch_id)
    _maybe_compact(spark, log_root, FEED_SCHEMA, batch_id, _latest_entry)
    return deltas


def _signed_sums(deltas: DataFrame, keys: list[str]) -> DataFrame:
    signed = F.col("sign")
    return deltas.groupBy(*keys).agg(
        F.sum(signed * F.coalesce(F.col("TOTAL_VALUE_SOLD"), F.lit(0.0))).alias("value_sum"),
        F.sum(F.when(F.col("TOTAL_VALUE_SOLD").isNotNull(), signed).otherwise(0)).cast("long").alias("value_n"),
        F.sum(signed * F.coalesce(F.col("UNIT_SOLD"), F.lit(0.0))).alias("units_sum"),
        F.sum(F.when(F.col("UNIT_SOLD").isNotNull(), signed).otherwise(0)).cast("long").alias("units_n"),
        F.sum(signed).cast("long").alias("entries"),
    )


_SUMS = ["value_sum", "value_n", "units_sum", "units_n", "entries"]


def _finish_totals(totals: DataFrame, keys: list[str], with_units: bool) -> DataFrame:
    cols = [*keys]
    if with_units:
        cols.append(F.when(F.col("units_n") > 0, F.col("units_sum")).alias("units"))
    cols += [F.when(F.col("value_n") > 0, F.col("value_sum")).alias("value"), "entries"]
    return totals.where(F.col("entries") > 0).select(*cols)


def _advance_totals(spark: SparkSession, table_dir: str, batch_id: int, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Running totals after this batch: the previous totals plus the batch's
    signed sums, published as the version of this batch (once)."""
    version = f"{batch_id:012d}"
    if has_version(spark, table_dir, version):
        return read_version(spark, table_dir, version)
    if current_version(spark, table_dir) is None:
        merged = sums
    else:
        merged = (
            read_current(spark, table_dir)
            .unionByName(sums)
            .groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in _SUMS])
        )
    write_new_version(merged, table_dir, version)
    return read_version(spark, table_dir, version)


def _totals_job(feed: DataFrame, out_dir: str, keys: list[str], publish, trigger: dict | None) -> None:
    spark = feed.sparkSession
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = version_deltas(batch, batch_id, f"{base}/entries")
        totals = _advance_totals(spark, f"{base}/sums", batch_id, _signed_sums(deltas, keys), keys)
        deltas.unpersist()
        publish(totals, batch_id)

    _run(_start(latest_versions(feed), out_dir, "update", handle, trigger))


def stream_rep_value_totals(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running value and entry totals per rep over the latest entry versions."""
    _totals_job(feed, out_dir, ["SALES_REP_ID"], lambda t, i: None, trigger)
    sums = read_current(feed.sparkSession, f"{out_dir.rstrip('/')}/sums")
    return _finish_totals(sums, ["SALES_REP_ID"], False)


def stream_sku_totals(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running units and value per SKU over the latest entry versions."""
    _totals_job(feed, out_dir, ["SKU_NAME"], lambda t, i: None, trigger)
    sums = read_current(feed.sparkSession, f"{out_dir.rstrip('/')}/sums")
    return _finish_totals(sums, ["SKU_NAME"], True)


def _top_reps(totals: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    finished = _finish_totals(totals, ["SALES_REP_ID"], False).where(F.col("SALES_REP_ID").isNotNull())
    order = [F.col("value").desc_nulls_last(), F.col("SALES_REP_ID").asc()]
    top = finished.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "SALES_REP_ID", "value"
    )


def stream_top_reps_by_value(feed: DataFrame, out_dir: str, k: int = 10, trigger: dict | None = None) -> DataFrame:
    """The live top k reps by value, refreshed after every micro-batch."""
    spark = feed.sparkSession
    ranking = f"{out_dir.rstrip('/')}/ranking"

    def publish(totals: DataFrame, batch_id: int) -> None:
        if not has_version(spark, ranking, f"{batch_id:012d}"):
            write_new_version(_top_reps(totals, k), ranking, f"{batch_id:012d}")

    _totals_job(feed, out_dir, ["SALES_REP_ID"], publish, trigger)
    return read_current(spark, ranking)


# --- daily value with day closing -------------------------------------------

_DAILY_GRAIN = ["SALES_REP_ID", "Date", "CUSTOMER_ID"]


def stream_rep_daily_value(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Value, entries and customers per rep and check-in day from on-time
    rows (arrived within 48 hours of check-in); late rows go to ``late``.

    Per micro-batch the signed changes per (rep, day, customer) are written
    as a batch of a change log.  A day is closed once the feed has reached
    its check-in date plus three days (no on-time row can still arrive); the
    rows of newly closed days are then appended to ``closed``.
    """
    spark = feed.sparkSession
    base = out_dir.rstrip("/")
    on_time = feed.where(is_on_time())

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = version_deltas(batch, batch_id, f"{base}/entries")
        dated = deltas.withColumn("Date", F.to_date(parse_visit_time_strict(F.col("CHECKIN_TIME"))))
        sums = _signed_sums(dated, _DAILY_GRAIN).drop("units_sum", "units_n").sortWithinPartitions("Date")
        write_batch_once(sums, f"{base}/changes", batch_id)
        _maybe_compact(spark, f"{base}/changes", _CHANGES_SCHEMA, batch_id, _sum_changes)
        deltas.unpersist()
        progress = batch.agg(F.max("received_at").alias("seen"))
        write_batch_once(progress, f"{base}/progress", batch_id)
        marks = read_batches(spark, f"{base}/progress", progress.schema).agg(
            F.max("seen").alias("now"), F.max(F.when(F.col("_batch") < batch_id, F.col("seen"))).alias("before")
        ).first()
        now, before = marks["now"], marks["before"]
        if now is None or now == before:
            return
        # A day closes at midnight three days after it: closed by ``now`` and
        # not yet by ``before`` (date filters that reach the log's scan).
        last_closed = now.date() - datetime.timedelta(days=3)
        first_new = None if before is None else before.date() - datetime.timedelta(days=2)
        newly = _daily_from_changes(spark, base, first_new, last_closed)
        write_batch_once(newly, f"{base}/closed", batch_id)

    late_query = _start(
        _late_rows(feed),
        f"{base}/late_job",
        "append",
        lambda b, i: write_batch_once(b.dropDuplicates(["upload_id", "ENTRY_ID"]), f"{base}/late_job/late", i),
        trigger,
    )
    _run(_start(latest_versions(on_time), out_dir, "update", handle, trigger))
    _run(late_query)
    return _daily_from_changes(spark, base)


_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("SALES_REP_ID", T.DoubleType()),
        T.StructField("Date", T.DateType()),
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("value_sum", T.DoubleType()),
        T.StructField("value_n", T.LongType()),
        T.StructField("entries", T.LongType()),
    ]
)


def _sum_changes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAILY_GRAIN).agg(
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_n").cast("long").alias("value_n"),
        F.sum("entries").cast("long").alias("entries"),
    )


def _daily_from_changes(
    spark: SparkSession, base: str, first: datetime.date | None = None, last: datetime.date | None = None
) -> DataFrame:
    changes = read_batches(spark, f"{base}/changes", _CHANGES_SCHEMA)
    if first is not None:
        changes = changes.where(F.col("Date") >= F.lit(first))
    if last is not None:
        changes = changes.where(F.col("Date") <= F.lit(last))
    current = _sum_changes(changes).where(F.col("entries") > 0)
    return current.groupBy("SALES_REP_ID", "Date").agg(
        F.when(F.sum("value_n") > 0, F.sum("value_sum")).alias("value"),
        F.sum("entries").cast("long").alias("entries"),
        F.count("CUSTOMER_ID").alias("customers"),
    )


# --- arrivals ----------------------------------------------------------------

def stream_device_upload_stats(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Per phone: uploads, retried uploads, rows, late uploads, largest delay."""
    spark = feed.sparkSession
    base = out_dir.rstrip("/")
    per_row = feed.groupBy("device_id", "upload_id", "ENTRY_ID").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(is_late()).alias("late"),
        F.max(delay_hours()).alias("delay"),
    )
    keys = ["device_id", "upload_id", "ENTRY_ID"]
    schema = T.StructType(
        [
            T.StructField("device_id", T.StringType()),
            T.StructField("upload_id", T.LongType()),
            T.StructField("ENTRY_ID", T.LongType()),
            T.StructField("copies", T.LongType()),
            T.StructField("late", T.BooleanType()),
            T.StructField("delay", T.DoubleType()),
        ]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{base}/updates", batch_id)
        _maybe_compact(spark, f"{base}/updates", schema, batch_id, lambda rows: latest_per_key(rows, keys))

    _run(_start(per_row, out_dir, "update", handle, trigger))
    rows = latest_per_key(read_batches(spark, f"{base}/updates", schema), keys)
    per_upload = rows.groupBy("device_id", "upload_id").agg(
        F.max(F.col("copies") > 1).alias("retried"),
        F.sum("copies").alias("rows"),
        F.max("late").alias("late"),
        F.max("delay").alias("delay"),
    )
    return per_upload.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(F.col("retried"), F.lit(1))).alias("retried_uploads"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_uploads"),
        F.max("delay").alias("max_delay_hours"),
    )


def stream_hourly_arrivals(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Rows, uploads and reps per clock hour of ``received_at``.

    No watermark is set, so a row older than rows already seen still counts
    in its own hour.
    """
    spark = feed.sparkSession
    base = out_dir.rstrip("/")
    per_key = feed.groupBy(
        F.date_trunc("hour", F.col("received_at")).alias("window_start"), "upload_id", "SALES_REP_ID"
    ).agg(F.count(F.lit(1)).alias("rows"))
    keys = ["window_start", "upload_id", "SALES_REP_ID"]
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("upload_id", T.LongType()),
            T.StructField("SALES_REP_ID", T.DoubleType()),
            T.StructField("rows", T.LongType()),
        ]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{base}/updates", batch_id)
        _maybe_compact(spark, f"{base}/updates", schema, batch_id, lambda rows: latest_per_key(rows, keys))

    _run(_start(per_key, out_dir, "update", handle, trigger))
    current = latest_per_key(read_batches(spark, f"{base}/updates", schema), keys)
    return current.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("upload_id").alias("uploads"),
        F.count_distinct("SALES_REP_ID").alias("reps"),
    ).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
        "rows",
        "uploads",
        "reps",
    )


# --- jobs over a folder of tables -------------------------------------------

def stream_source_path(base_dir: str, name: str) -> str:
    """Streaming path of table ``name``: its folder, or a one-file glob when
    the table is a single Parquet file (file streams need a folder or glob)."""
    import os

    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if os.path.isdir(path) or "://" in path:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed_stream(spark, stream_source_path(base_dir, "entry_feed"))


def _out(spark: SparkSession, job: str) -> str:
    from fieldtally.session import run_folder

    return run_folder(spark, job)


def feed_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_stream_ingest(_feed(spark, base_dir), _out(spark, "feed_ingest"))


def feed_late_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_late_uploads(_feed(spark, base_dir), _out(spark, "feed_late"))


def stream_rep_value_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_rep_value_totals(_feed(spark, base_dir), _out(spark, "rep_totals"))


def stream_sku_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_sku_totals(_feed(spark, base_dir), _out(spark, "sku_totals"))


def stream_rep_daily_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_rep_daily_value(_feed(spark, base_dir), _out(spark, "rep_daily"))


def stream_top_reps_by_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_top_reps_by_value(_feed(spark, base_dir), _out(spark, "top_reps"))


def stream_device_upload_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_device_upload_stats(_feed(spark, base_dir), _out(spark, "device_stats"))


def stream_hourly_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_hourly_arrivals(_feed(spark, base_dir), _out(spark, "hourly_arrivals"))


# Reference SQL (DuckDB dialect) over a view ``entry_feed``: the final
# results the streams must reach once the whole feed has been read.
_LATEST = """
latest AS (SELECT * FROM entry_feed
           QUALIFY ROW_NUMBER() OVER (PARTITION BY ENTRY_ID ORDER BY received_at DESC, upload_id DESC) = 1)
"""
_DELAY = "(EPOCH(received_at) - EPOCH(try_strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M'))) / 3600.0"

FEED_STREAM_INGEST_SQL = f"""
WITH {_LATEST}
SELECT ENTRY_ID, upload_id, received_at, SALES_REP_ID, SALES_REP, CUSTOMER_ID, CUSTOMER_CODE, CUSTOMER_NAME,
       SKU_NAME, UNIT_SOLD, TOTAL_VALUE_SOLD, CHECKIN_TIME, CHECKOUT_TIME FROM latest
"""

FEED_LATE_UPLOADS_SQL = f"""
SELECT DISTINCT upload_id, ENTRY_ID, device_id, SALES_REP_ID, received_at, CHECKIN_TIME, {_DELAY} AS hours_late
FROM entry_feed WHERE {_DELAY} > 48
"""

STREAM_REP_VALUE_TOTALS_SQL = f"""
WITH {_LATEST}
SELECT SALES_REP_ID, SUM(TOTAL_VALUE_SOLD) AS value, COUNT(*) AS entries FROM latest GROUP BY 1
"""

STREAM_SKU_TOTALS_SQL = f"""
WITH {_LATEST}
SELECT SKU_NAME, SUM(UNIT_SOLD) AS units, SUM(TOTAL_VALUE_SOLD) AS value, COUNT(*) AS entries FROM latest GROUP BY 1
"""

STREAM_TOP_REPS_BY_VALUE_SQL = f"""
WITH {_LATEST},
t AS (SELECT SALES_REP_ID, SUM(TOTAL_VALUE_SOLD) AS value FROM latest WHERE SALES_REP_ID IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, SALES_REP_ID) AS BIGINT) AS rank, SALES_REP_ID, value
FROM t ORDER BY rank LIMIT 10
"""

STREAM_REP_DAILY_VALUE_SQL = f"""
WITH on_time AS (SELECT * FROM entry_feed WHERE {_DELAY} <= 48
                 QUALIFY ROW_NUMBER() OVER (PARTITION BY ENTRY_ID ORDER BY received_at DESC, upload_id DESC) = 1)
SELECT SALES_REP_ID, CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE) AS Date, SUM(TOTAL_VALUE_SOLD) AS value,
       COUNT(*) AS entries, COUNT(DISTINCT CUSTOMER_ID) AS customers
FROM on_time GROUP BY 1, 2
"""

STREAM_DEVICE_UPLOAD_STATS_SQL = f"""
WITH r AS (SELECT device_id, upload_id, ENTRY_ID, COUNT(*) AS copies, bool_or(COALESCE({_DELAY} > 48, false)) AS late,
                  MAX({_DELAY}) AS delay FROM entry_feed GROUP BY 1, 2, 3),
u AS (SELECT device_id, upload_id, bool_or(copies > 1) AS retried, SUM(copies) AS n, bool_or(late) AS late,
             MAX(delay) AS delay FROM r GROUP BY 1, 2)
SELECT device_id, COUNT(*) AS uploads, COUNT(*) FILTER (WHERE retried) AS retried_uploads,
       CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) FILTER (WHERE late) AS late_uploads, MAX(delay) AS max_delay_hours
FROM u GROUP BY 1
"""

STREAM_HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS rows, COUNT(DISTINCT upload_id) AS uploads, COUNT(DISTINCT SALES_REP_ID) AS reps
FROM entry_feed GROUP BY 1, 2
"""
