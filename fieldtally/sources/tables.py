"""Table readers.

Each reader takes the folder that holds the tables (one Parquet file or
folder per table) and returns a lazily read ``DataFrame`` with the declared
schema, so projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.schema import ENTRY_SCHEMA, EXPORT_LINE_SCHEMA, FEED_SCHEMA, VISIT_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_entries(spark: SparkSession, base_dir: str, name: str = "field_entries") -> DataFrame:
    """The entry history: one row per sales entry, eleven typed columns."""
    return _typed(spark.read.parquet(table_path(base_dir, name)), ENTRY_SCHEMA)


def load_feed(spark: SparkSession, base_dir: str, name: str = "entry_feed") -> DataFrame:
    """The device feed as a batch table (the streaming jobs read it as a stream)."""
    return _typed(spark.read.parquet(table_path(base_dir, name)), FEED_SCHEMA)


def load_export_lines(spark: SparkSession, base_dir: str, name: str = "entry_export_lines") -> DataFrame:
    """Raw lines of the daily CSV export files."""
    return _typed(spark.read.parquet(table_path(base_dir, name)), EXPORT_LINE_SCHEMA)


def load_visits(spark: SparkSession, base_dir: str, name: str = "visit_archive") -> DataFrame:
    """The long visit history: one row per customer visit."""
    return _typed(spark.read.parquet(table_path(base_dir, name)), VISIT_SCHEMA)
