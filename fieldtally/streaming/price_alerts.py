"""Alerts for uploaded entries whose unit price is far from the SKU's usual one.

A rep can still correct a wrong quantity or value while in the shop, so each
micro-batch's alerts are written at once.  The usual prices come from the entry
history; uploads that are retried raise their alerts once, because the stream's
state remembers the alerts (not the entries) it has raised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.functions.canonical import canonical_name
from fieldtally.operators.median import median_of_counts
from fieldtally.session import run_folder
from fieldtally.sinks.batches import read_batches, write_batch_once
from fieldtally.sinks.versioned import read_current, write_new_version
from fieldtally.sources import load_entries
from fieldtally.streaming.feed import read_feed_stream, run_to_end, stream_source_path

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("ENTRY_ID", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("SALES_REP_ID", T.DoubleType()),
        T.StructField("sku", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("usual_price", T.DoubleType()),
    ]
)


def _is_priced() -> Column:
    return F.col("SKU_NAME").isNotNull() & (F.col("UNIT_SOLD") > 0) & (F.col("TOTAL_VALUE_SOLD") > 0)


def _unit_price() -> Column:
    return (F.col("TOTAL_VALUE_SOLD") / F.col("UNIT_SOLD")).alias("price")


def usual_prices(entries: DataFrame) -> DataFrame:
    """Rows (sku, usual_price): the median unit price of every SKU, all
    spellings of its name together."""
    per_name = entries.where(_is_priced()).groupBy("SKU_NAME", _unit_price()).agg(F.count(F.lit(1)).alias("lines"))
    names = per_name.select("SKU_NAME").distinct().withColumn("sku", canonical_name("SKU_NAME"))
    counts = per_name.join(names, "SKU_NAME").groupBy("sku", "price").agg(F.sum("lines").alias("lines"))
    return median_of_counts(counts, "sku", "price", "lines", "usual_price")


def stream_price_alerts(
    feed: DataFrame, entries: DataFrame, out_dir: str, factor: float = 2.0, trigger: dict | None = None
) -> DataFrame:
    """Raise an alert for every uploaded entry priced over ``factor`` times, or
    under one ``factor``-th of, its SKU's usual price; return all alerts so far.

    The usual prices are taken from ``entries`` at each start and kept in
    ``out_dir``.  Alerts are in ``out_dir`` as soon as their micro-batch is done;
    after a stop, a new start with the same folder goes on where it ended.
    """
    if factor <= 1:
        raise ValueError("factor must be greater than 1")
    spark = feed.sparkSession
    base = out_dir.rstrip("/")
    write_new_version(usual_prices(entries), f"{base}/usual_prices", uuid.uuid4().hex)
    prices = read_current(spark, f"{base}/usual_prices")
    priced = feed.where(_is_priced()).select(
        "upload_id", "ENTRY_ID", "device_id", "received_at", "SALES_REP_ID",
        canonical_name("SKU_NAME").alias("sku"), _unit_price(),
    )
    usual = F.col("usual_price")
    unusual = priced.join(prices, "sku").where(
        (F.col("price") > factor * usual) | (F.col("price") < usual / factor)
    )
    alerts = unusual.dropDuplicates(["upload_id", "ENTRY_ID"]).select(*ALERT_SCHEMA.fieldNames())
    run_to_end(alerts, base, "append", lambda batch, i: write_batch_once(batch, f"{base}/alerts", i), trigger)
    return price_alerts(spark, out_dir)


def price_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts raised so far, also while the stream runs."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/alerts", ALERT_SCHEMA).drop("_batch")


def stream_price_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_feed_stream(spark, stream_source_path(base_dir, "entry_feed"))
    return stream_price_alerts(feed, load_entries(spark, base_dir), run_folder(spark, "price_alerts"))


# Reference SQL (DuckDB dialect) over views ``entry_feed`` and ``field_entries``.
_SKU = "upper(trim(regexp_replace(nfc_normalize(SKU_NAME), '[\\s\\p{Z}]+', ' ', 'g')))"
_PRICED = "SKU_NAME IS NOT NULL AND UNIT_SOLD > 0 AND TOTAL_VALUE_SOLD > 0"
STREAM_PRICE_ALERTS_SQL = f"""
WITH usual AS (SELECT {_SKU} AS sku, MEDIAN(TOTAL_VALUE_SOLD / UNIT_SOLD) AS usual_price
               FROM field_entries WHERE {_PRICED} GROUP BY 1),
priced AS (SELECT DISTINCT upload_id, ENTRY_ID, device_id, received_at, SALES_REP_ID, {_SKU} AS sku,
                  TOTAL_VALUE_SOLD / UNIT_SOLD AS price FROM entry_feed WHERE {_PRICED})
SELECT priced.*, usual_price FROM priced JOIN usual USING (sku)
WHERE price > 2 * usual_price OR price < usual_price / 2
"""
