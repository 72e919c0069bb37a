"""Weights and volumes sold, from the pack sizes in product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import parse_visit_time
from fieldtally.functions.canonical import canonical_name
from fieldtally.sources import load_entries

_NUMBER = r"\d+(?:\.\d+)?"
# A unit ends its word, or is followed by the X that joins the next number.
_UNIT = r"(?:\s*(?:KG|GM|G|ML|LT|L)(?:(?!\p{L})|(?=X\s*\d)))"
_RUN = rf"{_NUMBER}{_UNIT}?(?:\s*[X*]\s*{_NUMBER}{_UNIT}?)*"


def pack_size(name: Column | str) -> Column:
    """The pack size in an upper-case product name, as a struct of ``measure``
    ('kg' or 'l') and ``size``; NULL if the name has none.

    It is the first run of numbers joined by X or * in which exactly one number
    has a unit: ``48 X 175GM`` is 8.4 kg, ``5LTX4`` 20 l.
    """
    name = F.col(name) if isinstance(name, str) else name

    def found(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    run = F.get(F.filter(found(name, _RUN), lambda r: F.size(found(r, "[GKLMT]+")) == 1), F.lit(0))
    unit = F.get(found(run, "[GKLMT]+"), F.lit(0))
    product = F.aggregate(found(run, _NUMBER), F.lit(1.0), lambda total, n: total * n.cast("double"))
    thousandths = unit.isin("G", "GM", "ML")
    return F.when(
        run.isNotNull(),
        F.struct(
            F.when(unit.contains("G"), "kg").otherwise("l").alias("measure"),
            F.when(thousandths, product / 1000).otherwise(product).alias("size"),
        ),
    )


def sku_weight_and_volume(entries: DataFrame) -> DataFrame:
    """Kilograms or litres sold per product and month, with the price of one.

    Spellings of a product count together.  Products without a pack size keep
    their value; their amount and price are NULL."""
    month = F.to_date(F.trunc(parse_visit_time("CHECKIN_TIME"), "month")).alias("month")
    typed = entries.where("SKU_NAME IS NOT NULL AND UNIT_SOLD IS NOT NULL AND CHECKIN_TIME IS NOT NULL")
    sums = typed.groupBy("SKU_NAME", month).agg(F.sum("UNIT_SOLD").alias("units"), F.sum("TOTAL_VALUE_SOLD").alias("value"))
    monthly = (
        sums.withColumn("sku", canonical_name("SKU_NAME"))
        .groupBy("sku", "month")
        .agg(F.sum("units").alias("units"), F.sum("value").alias("value"))
        .withColumn("pack", pack_size("sku"))
    )
    amount = F.col("pack.size") * F.col("units")
    return monthly.select(
        "sku", "month", "pack.measure", amount.alias("amount"), "value", F.try_divide("value", amount).alias("price")
    )


def sku_weight_and_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sku_weight_and_volume(load_entries(spark, base_dir))
