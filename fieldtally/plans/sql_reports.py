"""Reports from a caller's own SQL, saved as CSV under the caller's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans.approx import run_sql_over_entries
from fieldtally.session import job_folder
from fieldtally.sinks.csv_report import publish_csv, read_published_csv
from fieldtally.sources import load_entries

# Value, units and entries of every rep and product, as each name was typed.
VALUE_BY_REP_AND_SKU = """
SELECT SALES_REP_ID, SKU_NAME, COUNT(*) AS entries, SUM(UNIT_SOLD) AS units, SUM(TOTAL_VALUE_SOLD) AS value
FROM field_entries
WHERE SALES_REP_ID IS NOT NULL AND SKU_NAME <> ''
GROUP BY SALES_REP_ID, SKU_NAME
ORDER BY SALES_REP_ID, SKU_NAME
"""


def save_sql_report(spark: SparkSession, entries: DataFrame, sql: str, name: str, out_dir: str) -> DataFrame:
    """Run Spark SQL over the entries, save the result as the CSV report ``name``
    under ``out_dir`` and return the saved rows.

    The rows keep the query's order.  A later run under the same name replaces
    the report in one step; ``read_published_csv`` reads the current one.
    """
    if not name or name[0] in "._" or "/" in name or "\\" in name:
        raise ValueError(f"{name!r} can't be the name of a report")
    folder = f"{out_dir.rstrip('/')}/{name}"
    result = run_sql_over_entries(spark, entries, sql)
    publish_csv(result, folder)
    return read_published_csv(spark, folder, result.schema)


def sql_report_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    entries = load_entries(spark, base_dir)
    return save_sql_report(spark, entries, VALUE_BY_REP_AND_SKU, "value_by_rep_and_sku", job_folder(spark, "sql_reports"))
