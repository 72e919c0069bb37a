"""The cleaned entry table: one spelling per rep, customer and product.

For every id the most frequent spelling wins, counted per distinct text, so no
id's texts are ever gathered in one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times
from fieldtally.functions.canonical import canonical_name, clean_name
from fieldtally.session import job_folder
from fieldtally.sinks.versioned import read_current, write_new_version
from fieldtally.sources import load_entries

RID, CID = "SALES_REP_ID", "CUSTOMER_ID"


def _usual_spelling(entries: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """Rows (key, name): the most frequent cleaned ``text`` of each key; of
    equally frequent ones, the first by code point."""
    typed = entries.where(F.col(key).isNotNull() & F.col(text).isNotNull()).groupBy(key, text).agg(F.count(F.lit(1)).alias("n"))
    cleaned = typed.select(key, clean_name(text).alias("_clean"), "n").where("_clean IS NOT NULL")
    counts = cleaned.groupBy(key, "_clean").agg(F.sum("n").alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), "_clean")).alias("_best")).select(
        key, F.col("_best._clean").alias(name)
    )


def _sku_spelling(entries: DataFrame) -> DataFrame:
    """Rows (SKU_NAME, sku): for every name as typed, the most frequent cleaned
    one among those that differ from it only in case."""
    names = entries.where("SKU_NAME IS NOT NULL").groupBy("SKU_NAME").agg(F.count(F.lit(1)).alias("n"))
    keyed = names.select("SKU_NAME", "n", canonical_name("SKU_NAME").alias("_upper"))
    rows = keyed.select("_upper", F.col("SKU_NAME").alias("_typed"), "n")
    cleaned = rows.select("_upper", clean_name("_typed").alias("_clean"), "n").where("_clean IS NOT NULL")
    counts = cleaned.groupBy("_upper", "_clean").agg(F.sum("n").alias("n"))
    best = counts.groupBy("_upper").agg(F.min(F.struct((-F.col("n")).alias("n"), "_clean")).alias("_best"))
    return keyed.join(best, "_upper").select("SKU_NAME", F.col("_best._clean").alias("sku"))


def clean_entries(entries: DataFrame) -> DataFrame:
    """Each distinct cleaned row of ``entries``.

    Texts are in Unicode NFC, without white space at the ends and with single
    blanks inside; text of white space only is NULL.  Rep and customer names
    and codes are the most frequent ones of their id; rows without the id keep
    their own.  Visit times are real timestamps.  Versions of an ENTRY_ID that
    still differ all stay.
    """
    named = with_visit_times(entries)
    own = []
    for key, text, name in (
        (RID, "SALES_REP", "rep_name"), (CID, "CUSTOMER_CODE", "customer_code"), (CID, "CUSTOMER_NAME", "customer_name"),
    ):
        named = named.join(_usual_spelling(entries, key, text, f"_{name}"), key, "left")
        # Only rows without the id send their text to Python.
        own.append(F.coalesce(F.col(f"_{name}"), clean_name(F.when(F.col(key).isNull(), F.col(text)))).alias(name))
    return (
        named.join(_sku_spelling(entries), "SKU_NAME", "left")
        .select(
            "ENTRY_ID", RID, own[0], CID, own[1], own[2], "sku", "UNIT_SOLD", "TOTAL_VALUE_SOLD", "checkin_ts", "checkout_ts"
        )
        .distinct()
    )


def clean_entry_table(entries: DataFrame, table_dir: str) -> DataFrame:
    """Write the cleaned entries as the current version of the table in
    ``table_dir``, where ``read_current`` finds them, and return them."""
    write_new_version(clean_entries(entries), table_dir, uuid.uuid4().hex)
    return read_current(entries.sparkSession, table_dir)


def clean_entry_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_entry_table(load_entries(spark, base_dir), job_folder(spark, "clean_entries"))
