"""Streaming ingest of export files as they land.

Export lines arrive as Parquet files, each holding whole export files.  Every
micro-batch classifies its lines with the batch rules (header binding per
file, validation, typing) and writes the valid entries and the quarantined
lines in one write (told apart by ``kind``) into an idempotent batch
folder.  The source offsets and the batch folders together make each file
count exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.schema import ENTRY_COLUMNS, ENTRY_SCHEMA, EXPORT_LINE_SCHEMA
from fieldtally.sinks.batches import read_batches, write_batch_once
from fieldtally.sources.export_csv import classify_export_lines
from fieldtally.streaming.feed import _run, stream_source_path


def read_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
    + ENTRY_SCHEMA.fields
    + [T.StructField("kind", T.StringType())]
)


def export_files_stream_ingest(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the export ingest stream; returns (entries, quarantine) so far."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_export_lines(batch)
        outputs = classified.where(F.col("kind").isin("valid", "rejected")).select(
            "file_name", "line_no", "line", "reason", *ENTRY_COLUMNS, "kind"
        )
        write_batch_once(outputs, f"{base}/outputs", batch_id)

    query = (
        lines.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(handle)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    _run(query)
    return ingested_exports(lines.sparkSession, out_dir)


def ingested_exports(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    written = read_batches(spark, f"{out_dir.rstrip('/')}/outputs", _OUTPUT_SCHEMA)
    entries = written.where(F.col("kind") == "valid").select("file_name", "line_no", *ENTRY_COLUMNS)
    quarantine = written.where(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")
    return entries, quarantine


def export_files_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from fieldtally.session import run_folder

    stream = read_export_stream(spark, stream_source_path(base_dir, "entry_export_lines"))
    entries, _ = export_files_stream_ingest(stream, run_folder(spark, "export_stream"))
    return entries
