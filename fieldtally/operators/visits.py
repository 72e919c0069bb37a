"""Visits rebuilt from entry lines.

The data has no visit id: every line of one visit repeats the rep, the
customer and both times.  A visit is therefore the group of rows equal in
``SALES_REP_ID``, ``CUSTOMER_ID`` and the parsed check-in and check-out
(NULL equal to NULL, padded and unpadded text of one time agreeing).  The
grouping is one hash aggregate with a map-side partial step, so repeated
lines of a visit collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import with_visit_times

VISIT_KEY = ["SALES_REP_ID", "CUSTOMER_ID", "checkin_ts", "checkout_ts"]


def reconstruct_visits(entries: DataFrame) -> DataFrame:
    """One row per visit with lines, units, value, SKUs, duration and outcome.

    Rows without a check-in are dropped.  ``converted`` is true when some line
    of the visit has a positive value.
    """
    timed = with_visit_times(entries).where(F.col("checkin_ts").isNotNull())
    return (
        timed.groupBy(*VISIT_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("UNIT_SOLD").alias("units"),
            F.sum("TOTAL_VALUE_SOLD").alias("value"),
            F.count_distinct("SKU_NAME").alias("skus"),
            F.coalesce(F.max(F.col("TOTAL_VALUE_SOLD") > 0), F.lit(False)).alias("converted"),
        )
        .withColumn(
            "duration_minutes",
            (F.col("checkout_ts") - F.col("checkin_ts")).cast("long") / F.lit(60.0),
        )
        .withColumn("checkin_date", F.to_date("checkin_ts"))
    )
