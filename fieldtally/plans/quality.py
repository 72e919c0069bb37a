"""Data quality: rule-break counts, rep id/name conflicts, repeated rows and
conflicting versions, and entries synced late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import is_blank, strip_space_separators, with_visit_times
from fieldtally.operators.prefix import prefix_over_order
from fieldtally.schema import ENTRY_COLUMNS
from fieldtally.sources import load_entries

RID = "SALES_REP_ID"

# Quality checks in report order.
QUALITY_CHECKS = [
    "null_rep_id",
    "blank_rep_name",
    "null_customer",
    "null_sku_with_value",
    "null_checkin",
    "null_checkout",
    "checkout_before_checkin",
    "crosses_midnight",
    "zero_units",
    "negative_value",
    "repeated_row",
    "conflicting_entry_id",
]


def distinct_rows(entries: DataFrame) -> DataFrame:
    """Distinct entry rows (NULL equal to NULL) with ``copies`` and
    ``versions`` (distinct rows sharing the ENTRY_ID, NULL ids together)."""
    rows = entries.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    versions = rows.groupBy(F.col("ENTRY_ID").alias("_vid")).agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(versions, F.col("ENTRY_ID").eqNullSafe(F.col("_vid")), "inner").select(
        *ENTRY_COLUMNS, "copies", "versions"
    )


def entry_history_dedup(entries: DataFrame) -> DataFrame:
    """One row per distinct entry row, with its copies and the number of
    versions of its ENTRY_ID."""
    return distinct_rows(entries)


def entry_quality_counts(entries: DataFrame) -> DataFrame:
    """How many entry rows break each common rule (every rule listed)."""
    timed = with_visit_times(entries)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    row_checks = timed.agg(
        n(F.col(RID).isNull()).alias("null_rep_id"),
        n(is_blank("SALES_REP")).alias("blank_rep_name"),
        n(F.col("CUSTOMER_ID").isNull()).alias("null_customer"),
        n(
            F.col("SKU_NAME").isNull()
            & F.col("TOTAL_VALUE_SOLD").isNotNull()
            & (F.col("TOTAL_VALUE_SOLD") != 0)
        ).alias("null_sku_with_value"),
        n(F.col("CHECKIN_TIME").isNull()).alias("null_checkin"),
        n(F.col("CHECKOUT_TIME").isNull()).alias("null_checkout"),
        n(F.col("checkout_ts") < F.col("checkin_ts")).alias("checkout_before_checkin"),
        n(F.to_date("checkout_ts") > F.col("checkin_date")).alias("crosses_midnight"),
        n(F.col("UNIT_SOLD") == 0).alias("zero_units"),
        n(F.col("TOTAL_VALUE_SOLD") < 0).alias("negative_value"),
    )
    dup_checks = distinct_rows(entries).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("versions") >= 2, F.col("copies"))), F.lit(0)).alias("conflicting_entry_id"),
    )
    return _as_rows(row_checks, QUALITY_CHECKS[:10]).unionByName(_as_rows(dup_checks, QUALITY_CHECKS[10:]))


def _as_rows(one_row: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check, rows) rows."""
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in checks)
    return one_row.select(F.expr(f"stack({len(checks)}, {pairs}) AS (check, rows)"))


def rep_id_name_conflicts(entries: DataFrame) -> DataFrame:
    """Rep ids written under two or more exact names, with the spellings and
    how many names remain after stripping spaces and upper-casing."""
    named = entries.where(F.col(RID).isNotNull() & F.col("SALES_REP").isNotNull())
    cleaned = F.upper(strip_space_separators("SALES_REP"))
    per_id = named.groupBy(RID).agg(
        F.count_distinct("SALES_REP").alias("spellings"),
        F.count_distinct(F.when(cleaned != "", cleaned)).alias("canonical_names"),
        F.array_sort(F.collect_set("SALES_REP")).alias("names"),
        F.count(F.lit(1)).alias("entries"),
    )
    return per_id.where(F.col("spellings") >= 2).select(RID, "spellings", "canonical_names", "names", "entries")


def late_synced_entries(entries: DataFrame) -> DataFrame:
    """Entries whose ENTRY_ID is higher than that of entries checked in more
    than a day after them: recorded_by is the latest check-in date among all
    rows with a smaller or equal ENTRY_ID.  Repeated rows count once; each
    version of an entry has a row of its own."""
    timed = with_visit_times(
        entries.distinct().where(F.col("ENTRY_ID").isNotNull() & F.col("CHECKIN_TIME").isNotNull())
    ).select("ENTRY_ID", RID, "checkin_date")
    running = prefix_over_order(
        timed, "ENTRY_ID", False, peer_maxes={"recorded_by": F.col("checkin_date")}
    )
    late = running.withColumn("days_late", F.datediff("recorded_by", "checkin_date").cast("int")).where(
        F.col("days_late") > 1
    )
    return late.select("ENTRY_ID", RID, "checkin_date", "recorded_by", "days_late")


def entry_history_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return entry_history_dedup(load_entries(spark, base_dir))


def entry_quality_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return entry_quality_counts(load_entries(spark, base_dir))


def rep_id_name_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_id_name_conflicts(load_entries(spark, base_dir))


def late_synced_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_synced_entries(load_entries(spark, base_dir))


# Reference SQL (DuckDB dialect) over a view ``field_entries``.
ENTRY_HISTORY_DEDUP_SQL = """
WITH r AS (SELECT *, COUNT(*) AS copies FROM field_entries GROUP BY ALL),
v AS (SELECT ENTRY_ID, COUNT(*) AS versions FROM r GROUP BY 1)
SELECT r.*, v.versions FROM r JOIN v ON r.ENTRY_ID IS NOT DISTINCT FROM v.ENTRY_ID
"""

REP_ID_NAME_CONFLICTS_SQL = """
SELECT SALES_REP_ID, COUNT(DISTINCT SALES_REP) AS spellings,
       COUNT(DISTINCT NULLIF(upper(regexp_replace(SALES_REP, '^\\p{Zs}+|\\p{Zs}+$', '', 'g')), '')) AS canonical_names,
       list_sort(list_distinct(list(SALES_REP))) AS names, COUNT(*) AS entries
FROM field_entries WHERE SALES_REP_ID IS NOT NULL AND SALES_REP IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT SALES_REP) >= 2
"""

LATE_SYNCED_ENTRIES_SQL = """
WITH t AS (SELECT ENTRY_ID, SALES_REP_ID, CAST(strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS DATE) AS checkin_date
           FROM (SELECT DISTINCT * FROM field_entries) WHERE ENTRY_ID IS NOT NULL AND CHECKIN_TIME IS NOT NULL),
r AS (SELECT *, MAX(checkin_date) OVER (ORDER BY ENTRY_ID RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS recorded_by FROM t)
SELECT ENTRY_ID, SALES_REP_ID, checkin_date, recorded_by, CAST(recorded_by - checkin_date AS INTEGER) AS days_late
FROM r WHERE recorded_by - checkin_date > 1
"""

ENTRY_QUALITY_COUNTS_SQL = """
WITH t AS (SELECT *, strptime(CHECKIN_TIME, '%m/%d/%Y %H:%M') AS tin,
                  strptime(CHECKOUT_TIME, '%m/%d/%Y %H:%M') AS tout FROM field_entries),
d AS (SELECT *, COUNT(*) AS copies FROM field_entries GROUP BY ALL),
v AS (SELECT ENTRY_ID FROM d GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT 'null_rep_id' AS check, COUNT(*) FILTER (WHERE SALES_REP_ID IS NULL) AS rows FROM t
UNION ALL SELECT 'blank_rep_name', COUNT(*) FILTER (WHERE SALES_REP IS NULL
   OR regexp_replace(SALES_REP, '^\\p{Zs}+|\\p{Zs}+$', '', 'g') = '') FROM t
UNION ALL SELECT 'null_customer', COUNT(*) FILTER (WHERE CUSTOMER_ID IS NULL) FROM t
UNION ALL SELECT 'null_sku_with_value', COUNT(*) FILTER (WHERE SKU_NAME IS NULL AND TOTAL_VALUE_SOLD IS NOT NULL
   AND TOTAL_VALUE_SOLD <> 0) FROM t
UNION ALL SELECT 'null_checkin', COUNT(*) FILTER (WHERE CHECKIN_TIME IS NULL) FROM t
UNION ALL SELECT 'null_checkout', COUNT(*) FILTER (WHERE CHECKOUT_TIME IS NULL) FROM t
UNION ALL SELECT 'checkout_before_checkin', COUNT(*) FILTER (WHERE tout < tin) FROM t
UNION ALL SELECT 'crosses_midnight', COUNT(*) FILTER (WHERE CAST(tout AS DATE) > CAST(tin AS DATE)) FROM t
UNION ALL SELECT 'zero_units', COUNT(*) FILTER (WHERE UNIT_SOLD = 0) FROM t
UNION ALL SELECT 'negative_value', COUNT(*) FILTER (WHERE TOTAL_VALUE_SOLD < 0) FROM t
UNION ALL SELECT 'repeated_row', COALESCE(SUM(copies - 1), 0) FROM d
UNION ALL SELECT 'conflicting_entry_id', COALESCE(SUM(copies), 0) FROM d
   WHERE ENTRY_ID IN (SELECT ENTRY_ID FROM v) OR (ENTRY_ID IS NULL AND EXISTS (SELECT 1 FROM v WHERE ENTRY_ID IS NULL))
"""
