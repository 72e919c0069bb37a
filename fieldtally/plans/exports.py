"""Batch jobs: the nine leaderboard CSV files, the per-rep report folders
with their manifest, and one spreadsheet workbook per top rep.

Each job reads the entry table once: the columns the reports need are
selected and persisted, every report is computed from that copy, and it is
released at the end.  The leaderboards replace those of an earlier run; the
per-rep outputs need a new folder each.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.functions import report_name
from fieldtally.plans import leaderboards as lb
from fieldtally.plans import rep_reports as rr
from fieldtally.schema import ENTRY_COLUMNS
from fieldtally.session import job_folder, release_with, run_folder, ship_package
from fieldtally.sinks.csv_report import CSV_OPTIONS, as_csv_text, publish_csv, write_report_csv
from fieldtally.sinks.workbook import MAX_SHEET_ROWS, workbook_bytes, write_bytes
from fieldtally.sources import load_entries

# Output names of the nine leaderboards, in the order they are written.
LEADERBOARD_OUTPUTS = [
    ("top_10_most_selling_skus_by_quantity_sold", lb.top_skus_by_quantity),
    ("top_10_most_selling_skus_by_value_sold", lb.top_skus_by_value),
    ("top_10_least_selling_skus_by_quantity_sold", lb.bottom_skus_by_quantity),
    ("top_10_least_selling_skus_By_value_sold", lb.bottom_skus_by_value),
    ("top_10_customers_by_total_value_purchased", lb.top_customers_by_value),
    ("top_10_sales_representatives_by_value_sold", lb.top_reps_by_value),
    ("top_10_sales_representatives_by_time_spent", lb.top_reps_by_time),
    ("top_10_sales_representatives_by_value_day_wise_average_value_sold", rr.top_reps_daily_value),
    ("top_10_sales_representatives_by_value_day_wise_average_time_spent", rr.top_reps_daily_time_calendar_days),
]


def _read_once(entries: DataFrame) -> DataFrame:
    return entries.select(*ENTRY_COLUMNS).persist()


def leaderboard_export(entries: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Write the nine leaderboards as CSV reports under ``out_dir``, in place of
    those of an earlier run.

    Returns one row per output: its name and the data rows written.
    """
    spark = entries.sparkSession
    shared = _read_once(entries)

    def write_one(name, report):
        result = report(shared, k).cache()
        try:
            publish_csv(result, f"{out_dir.rstrip('/')}/{name}", write_report_csv)
            return name, result.count()
        finally:
            result.unpersist()

    try:
        # The reports are independent Spark jobs over the same persisted
        # input; submitting them together lets the scheduler overlap them.
        with ThreadPoolExecutor(max_workers=len(LEADERBOARD_OUTPUTS)) as pool:
            futures = [pool.submit(write_one, name, report) for name, report in LEADERBOARD_OUTPUTS]
            written = [f.result() for f in futures]
    finally:
        shared.unpersist()
    return spark.createDataFrame(written, "report string, rows bigint")


def _with_report_names(df: DataFrame, ranking: DataFrame) -> DataFrame:
    names = ranking.select("rank", report_name(F.col("rank"), F.col("SALES_REP")).alias("report"))
    return df.join(F.broadcast(names), "rank", "inner")


def rep_report_export(entries: DataFrame, out_dir: str, k: int = 3, fmt: str = "csv") -> DataFrame:
    """Overview, top k named reps, and each rep's transactions and daily
    summary written under a folder per report name; returns the manifest.

    Both tables are range-partitioned by (report, date, index) before the
    write, so a busy rep's rows are spread over several ordered files and
    the files of one report folder, read in name order, are in date order.
    A ranked rep without rows gets a file with a header only.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError("fmt must be 'csv' or 'parquet'")
    base = out_dir.rstrip("/")
    shared = _read_once(entries)
    try:
        overview = lb.dataset_overview(shared)
        ranking = rr.rank_reps(shared, k).cache()
        tx = _with_report_names(rr.rep_transactions(shared, ranking), ranking)
        summary = _with_report_names(rr.rep_daily_summary(shared, ranking), ranking)
        outputs = [
            ("overview", overview, []),
            ("ranking", ranking.orderBy("rank"), []),
            ("transactions", tx, ["report", "Date", "SKU_Index"]),
            ("summary", summary, ["report", "Date"]),
        ]
        manifest = rep_report_manifest(ranking, tx, summary).cache()
        outputs.append(("manifest", manifest, []))

        def write_one(folder, df, order):
            if order:
                df = df.repartitionByRange(*order).sortWithinPartitions(*order)
                writer = (as_csv_text(df) if fmt == "csv" else df).write.partitionBy("report")
            else:
                writer = (as_csv_text(df) if fmt == "csv" else df).coalesce(1).write
            writer = writer.mode("errorifexists")
            if fmt == "csv":
                writer.options(**CSV_OPTIONS).csv(folder)
            else:
                writer.parquet(folder)

        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            for future in [pool.submit(write_one, f"{base}/{name}", df, order) for name, df, order in outputs]:
                future.result()
        for rep in manifest.collect():
            for name, df, rows in (("transactions", tx, rep.transaction_rows), ("summary", summary, rep.summary_rows)):
                if not rows:
                    folder = f"{base}/{name}/report={_partition_text(rep.report)}"
                    write_one(folder, df.drop("report").limit(0), [])
        ranking.unpersist()
    finally:
        shared.unpersist()
    return release_with(manifest.select("*"), manifest)


def _partition_text(value: str) -> str:
    """``value`` as Spark spells it in the name of a partition folder."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "\x7f\"#%'*/:=?\\{[]^" else c for c in value)


def rep_report_manifest(ranking: DataFrame, tx: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per ranked rep: report name and rows in each of its tables."""
    tx_rows = tx.groupBy("rank").agg(F.count(F.lit(1)).alias("transaction_rows"))
    summary_rows = summary.groupBy("rank").agg(F.count(F.lit(1)).alias("summary_rows"))
    return (
        ranking.select("rank", "SALES_REP_ID", "SALES_REP", report_name(F.col("rank"), F.col("SALES_REP")).alias("report"))
        .join(tx_rows, "rank", "left")
        .join(summary_rows, "rank", "left")
        .select(
            "rank",
            "SALES_REP_ID",
            "SALES_REP",
            "report",
            F.coalesce("transaction_rows", F.lit(0)).alias("transaction_rows"),
            F.coalesce("summary_rows", F.lit(0)).alias("summary_rows"),
        )
        .orderBy("rank")
    )


TX_SHEET = ["Date", "SKU_Index", "SKU_Sold", "Price_per_SKU", "Quantity_Sold", "Value_Sold"]
SUMMARY_SHEET = [
    "Date",
    "Total_Quantity_Sold",
    "Total_Value_Sold",
    "Number_of_Unique_SKUs_Sold",
    "Count_of_Unique_Customers_Served",
    "Number_of_Visits_Made",
    "Conversion_Percentage",
    "Total_Time_Spent_Minutes",
]
_WORKBOOK_RESULT = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("transaction_rows", T.LongType()),
        T.StructField("summary_rows", T.LongType()),
    ]
)


def _workbook_writer(out_dir: str):
    def build(tx: pd.DataFrame, summary: pd.DataFrame) -> pd.DataFrame:
        marker = tx[tx["_marker"]]
        rank = int(marker["rank"].iloc[0])
        file_name = f"{marker['report'].iloc[0]}.xlsx"
        rows_tx = tx[~tx["_marker"]].sort_values(["Date", "SKU_Index"])
        rows_summary = summary.sort_values("Date")

        def records(pdf, cols):
            return [tuple(None if pd.isna(v) else v for v in rec) for rec in pdf[cols].itertuples(index=False)]

        data = workbook_bytes(
            [
                ("Day_wise_Transactions", TX_SHEET, records(rows_tx, TX_SHEET)),
                ("Summary_Report", SUMMARY_SHEET, records(rows_summary, SUMMARY_SHEET)),
            ]
        )
        write_bytes(f"{out_dir.rstrip('/')}/{file_name}", data)
        return pd.DataFrame(
            [(rank, file_name, len(rows_tx), len(rows_summary))],
            columns=["rank", "file_name", "transaction_rows", "summary_rows"],
        )

    return build


def rep_workbook_export(entries: DataFrame, out_dir: str, k: int = 3) -> DataFrame:
    """Write one two-sheet workbook per top-k rep; returns one row per file.

    Each workbook is encoded by one Python task from its rep's rows (the two
    tables are cogrouped by rank).  A sheet holds at most 1,048,576 rows, so
    the row counts are checked first and the job fails rather than truncate.
    """
    ship_package(entries.sparkSession)
    shared = _read_once(entries)
    try:
        ranking = rr.rank_reps(shared, k).cache()
        names = ranking.select("rank", report_name(F.col("rank"), F.col("SALES_REP")).alias("report"))
        tx = rr.rep_transactions(shared, ranking).select("rank", *TX_SHEET).cache()
        summary = rr.rep_daily_summary(shared, ranking).select("rank", *SUMMARY_SHEET).cache()
        for table in (tx, summary):
            biggest = table.groupBy("rank").count().agg(F.max("count")).first()[0]
            if biggest is not None and biggest + 1 > MAX_SHEET_ROWS:
                raise ValueError(
                    f"a rep has {biggest} rows, more than a sheet holds; use rep_report_export instead"
                )
        markers = names.select(
            "rank",
            *[F.lit(None).cast(tx.schema[c].dataType).alias(c) for c in TX_SHEET],
            F.col("report"),
            F.lit(True).alias("_marker"),
        )
        tx_marked = tx.withColumn("report", F.lit(None).cast("string")).withColumn("_marker", F.lit(False))
        tx_all = tx_marked.unionByName(markers)
        # Fresh column identities, since both sides descend from the ranking.
        summary_side = summary.select(*[F.col(c).alias(c) for c in summary.columns])
        result = (
            tx_all.groupBy("rank")
            .cogroup(summary_side.groupBy("rank"))
            .applyInPandas(_workbook_writer(out_dir), schema=_WORKBOOK_RESULT)
            .orderBy("rank")
            .cache()
        )
        result.count()
        for table in (tx, summary, ranking):
            table.unpersist()
    finally:
        shared.unpersist()
    return release_with(result.select("*"), result)


def leaderboard_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaderboard_export(load_entries(spark, base_dir), job_folder(spark, "leaderboards"))


def rep_report_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_report_export(load_entries(spark, base_dir), run_folder(spark, "rep_reports"))


def rep_workbook_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep_workbook_export(load_entries(spark, base_dir), run_folder(spark, "rep_workbooks"))
