"""Totals at every level of month, rep and product, kept as a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.functions.canonical import canonical_name
from fieldtally.session import job_folder
from fieldtally.sinks.versioned import current_path, write_new_version
from fieldtally.sources import load_entries

LEVEL = ["by_month", "by_rep", "by_sku"]
DIMENSIONS = ["month", "SALES_REP_ID", "sku"]
CUBE_SCHEMA = (
    "by_month boolean, by_rep boolean, by_sku boolean, month date, SALES_REP_ID double, sku string, "
    "entries bigint, customers bigint, units double, value double"
)


def cube_totals(entries: DataFrame) -> DataFrame:
    """Entries, distinct customers, units and value for every subset of month,
    rep and canonical product name.

    ``by_month``, ``by_rep`` and ``by_sku`` name the level of a row, which tells
    a missing value's own group from a dimension summed over.  Entries are first
    added up per customer, so the eight levels read far fewer rows.
    """
    month = F.to_date(F.trunc(parse_visit_time("CHECKIN_TIME"), "month")).alias("month")
    sums = [F.sum("units").alias("units"), F.sum("value").alias("value")]
    per_customer = entries.groupBy(month, "SALES_REP_ID", "SKU_NAME", "CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("UNIT_SOLD").alias("units"), F.sum("TOTAL_VALUE_SOLD").alias("value")
    )
    names = entries.select("SKU_NAME").distinct().where("SKU_NAME IS NOT NULL").withColumn("sku", canonical_name("SKU_NAME"))
    return (
        per_customer.join(names, "SKU_NAME", "left")
        .cube(*DIMENSIONS)
        .agg(
            *[(F.grouping(d) == 0).alias(name) for name, d in zip(LEVEL, DIMENSIONS)],
            F.sum("entries").alias("entries"), F.count_distinct("CUSTOMER_ID").alias("customers"), *sums,
        )
        .select(*LEVEL, *DIMENSIONS, "entries", "customers", "units", "value")
    )


def _write_by_level(cube: DataFrame, path: str) -> None:
    cube.hint("rebalance", *LEVEL).write.partitionBy(*LEVEL).parquet(path)


def read_cube(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest cube in ``table_dir``.  Each level has its own files: a filter
    on ``by_month``, ``by_rep`` and ``by_sku`` reads no other level."""
    stored = spark.read.schema(CUBE_SCHEMA).parquet(current_path(spark, table_dir))
    return stored.select(*LEVEL, *DIMENSIONS, "entries", "customers", "units", "value")


def sales_cube(entries: DataFrame, table_dir: str) -> DataFrame:
    """Write ``cube_totals`` as the current version of the table in ``table_dir``
    and return it as dashboards read it."""
    write_new_version(cube_totals(entries), table_dir, uuid.uuid4().hex, write=_write_by_level)
    return read_cube(entries.sparkSession, table_dir)


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_cube(load_entries(spark, base_dir), job_folder(spark, "sales_cube"))
