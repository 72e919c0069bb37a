"""CSV output of bounded reports.

Numbers are written as plain decimals (``16605358.0``, never
``1.6605358E7``), text is quoted only when it holds a comma or a quote
(quotes doubled) and blanks are kept as typed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.sinks.versioned import current_path, write_new_version


def plain_decimal(col: Column) -> Column:
    """Text of a double without exponent and with all its digits: the shortest
    decimal that reads back as the same number (``3.0``, ``0.5``, ``34580.5``)."""
    text = col.cast("double").cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)\z"
    sign, lead, digits = (F.regexp_extract(text, parts, k) for k in (1, 2, 3))
    digits = F.regexp_replace(digits, r"0+\z", "")
    shift = F.regexp_extract(text, parts, 4).try_cast("int")
    padded = F.rpad(digits, F.greatest(shift, F.length(digits)), "0")
    rest = F.substring(padded, shift + 1, F.length(padded))
    large = F.concat(sign, lead, F.substring(padded, F.lit(1), shift), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), lead, digits)
    return F.when(shift.isNull(), text).when(shift >= 0, large).otherwise(small)


def as_csv_text(df: DataFrame) -> DataFrame:
    """Columns turned into the text the CSV file should hold."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_decimal(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a bounded, ordered report as one CSV file in folder ``path``.

    The report must already be small (a top-k or a per-rep summary): it is
    gathered into one partition, keeping its order.  ``path`` must not exist.
    """
    write_csv(report.coalesce(1), path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows of any number as CSV files in folder ``path``, which must not
    exist.  The files, in name order, keep the order of the rows; each has a
    header."""
    as_csv_text(rows).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def publish_csv(report: DataFrame, folder: str, write=write_csv) -> str:
    """Make ``report`` the current content of ``folder`` and return the path of
    its files.  It replaces an earlier report in one step; that one's files stay
    for readers that still have them open."""
    return write_new_version(report, folder, uuid.uuid4().hex, write)


def read_published_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The current report of ``folder``, typed as ``schema``; columns of nested
    types are read as text."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    flat = [T.StructField(f.name, T.StringType() if isinstance(f.dataType, nested) else f.dataType) for f in schema.fields]
    reader = spark.read.schema(T.StructType(flat)).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST")
    return reader.csv(current_path(spark, folder))
