"""Nightly merge of exports and phone uploads into the entry history.

The merged table keeps, beside the eleven entry columns, which version of an
entry it holds (``VERSION``: its date and where it came from; NULL for rows
that no upload or export has changed).  A later night therefore never puts an
older version back, and merging the same input again finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.schema import ENTRY_COLUMNS
from fieldtally.session import run_folder
from fieldtally.sinks.versioned import current_version, read_current, write_new_version
from fieldtally.sources import load_entries, load_export_lines, load_feed
from fieldtally.sources.export_csv import classify_export_lines, export_quarantine

#: Orders the versions of an entry: by date; of the same date an upload comes
#: after an export, then the greater upload_id, or file name and line number.
VERSION = "struct<dated timestamp_ntz, uploaded boolean, upload_id bigint, file_name string, line_no bigint>"


def latest_changes(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """The latest version of every entry among the valid ``exports`` lines
    (typed rows) and the uploads in ``feed``, with its ``VERSION``."""

    def versions(rows: DataFrame, dated: str, uploaded: bool, places: dict[str, str]) -> DataFrame:
        parts = [
            F.col(dated).alias("dated"),
            F.lit(uploaded).alias("uploaded"),
            *[F.expr(places.get(c, "NULL")).alias(c) for c in ("upload_id", "file_name", "line_no")],
        ]
        return rows.select(*ENTRY_COLUMNS, F.struct(*parts).cast(VERSION).alias("VERSION"))

    both = versions(exports, "file_modified", False, {"file_name": "file_name", "line_no": "line_no"}).unionByName(
        versions(feed.where("ENTRY_ID IS NOT NULL"), "received_at", True, {"upload_id": "upload_id"})
    )
    latest = both.groupBy("ENTRY_ID").agg(
        F.max_by(F.struct(*ENTRY_COLUMNS), "VERSION").alias("entry"), F.max("VERSION").alias("VERSION")
    )
    return latest.select("entry.*", "VERSION")


def _daily_totals(rows: DataFrame) -> DataFrame:
    """Totals per rep and day before and after the merge, from rows marked as
    ``gone`` (replaced) or ``new``."""
    value = F.col("TOTAL_VALUE_SOLD")
    return (
        rows.where(F.col("SALES_REP_ID").isNotNull() & F.col("CHECKIN_TIME").isNotNull())
        .groupBy("SALES_REP_ID", F.to_date(parse_visit_time("CHECKIN_TIME")).alias("Date"))
        .agg(
            F.count_if(~F.col("new")).alias("old_entries"),
            F.count_if(~F.col("gone")).alias("new_entries"),
            F.sum(F.when(~F.col("new"), value)).alias("old_value"),
            F.sum(F.when(~F.col("gone"), value)).alias("new_value"),
        )
    )


def refresh_history(history: DataFrame, export_lines: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Merge new versions of entries into ``history`` and return the daily rep
    totals that this changes.

    ``history`` is an entry table, or the ``entries`` table that an earlier
    refresh wrote to the same ``out_dir``.  Every row of a changed ENTRY_ID is
    replaced by the entry's latest version; all other rows stay, repeated ones
    and those without an id included.  Under ``out_dir`` the run publishes
    versions of the tables ``quarantine`` (rejected export lines), ``entries``
    and ``daily_totals``.  When there is nothing new, the last two stay as they
    are.
    """
    spark = history.sparkSession
    base, run = out_dir.rstrip("/"), uuid.uuid4().hex
    if "VERSION" not in history.columns:
        history = history.withColumn("VERSION", F.lit(None).cast(VERSION))
    classified = classify_export_lines(export_lines).persist()
    try:
        write_new_version(export_quarantine(classified), f"{base}/quarantine", run)
        valid = classified.where("kind = 'valid'").select("file_modified", "file_name", "line_no", *ENTRY_COLUMNS)
        incoming = latest_changes(valid, feed)
        held = history.where("VERSION IS NOT NULL").select("ENTRY_ID", F.col("VERSION").alias("held"))
        newer = incoming.join(held, "ENTRY_ID", "left").where("held IS NULL OR VERSION > held").drop("held")
        write_new_version(newer, f"{base}/changes", run)
    finally:
        classified.unpersist()
    changes = read_current(spark, f"{base}/changes")
    first_run = current_version(spark, f"{base}/entries") is None
    changed = changes.select("ENTRY_ID", F.lit(True).alias("gone"))
    marked = history.join(changed, "ENTRY_ID", "left").select(
        *ENTRY_COLUMNS, "VERSION", F.coalesce("gone", F.lit(False)).alias("gone"), F.lit(False).alias("new")
    )
    after = marked.unionByName(changes.withColumn("gone", F.lit(False)).withColumn("new", F.lit(True)))
    if first_run or not changes.isEmpty():
        write_new_version(_daily_totals(after), f"{base}/daily_totals", run)
        write_new_version(after.where(~F.col("gone")).select(*ENTRY_COLUMNS, "VERSION"), f"{base}/entries", run)
        totals = read_current(spark, f"{base}/daily_totals")
    else:
        totals = read_current(spark, f"{base}/daily_totals").limit(0)
    moved = F.abs(F.col("new_value") - F.col("old_value")) > 0.01
    return totals.where(
        (F.col("old_entries") != F.col("new_entries"))
        | F.coalesce(moved, F.col("old_value").isNull() != F.col("new_value").isNull())
    )


def nightly_sales_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One night's refresh: the whole history with all exports and uploads."""
    return refresh_history(
        load_entries(spark, base_dir),
        load_export_lines(spark, base_dir),
        load_feed(spark, base_dir),
        run_folder(spark, "nightly_refresh"),
    )
