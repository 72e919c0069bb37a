"""A copy of the sales history without names, for analysts outside the company."""

from __future__ import annotations

import hmac
import secrets
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.session import job_folder, ship_package
from fieldtally.sinks.versioned import read_current, write_new_version
from fieldtally.sources import load_entries, load_visits

KEPT = ["SKU_NAME", "UNIT_SOLD", "TOTAL_VALUE_SOLD", "CHECKIN_TIME", "CHECKOUT_TIME"]


def id_token(key: bytes, kind: str, value: str) -> str:
    """The token of one id: 32 hex digits of its HMAC-SHA256 under ``key``."""
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256").hex()[:32]


def _tokens(key: bytes, kind: str, col: Column) -> Column:
    # The key travels inside the function, not as a literal: Spark writes the
    # literals of a plan to its event log.
    @F.pandas_udf(T.StringType())
    def token(ids: pd.Series) -> pd.Series:
        known = {i: id_token(key, kind, i) for i in ids.dropna().unique()}
        return pd.Series([known.get(i) for i in ids], dtype=object)

    return token(col.cast("string"))


def without_names(entries: DataFrame, visits: DataFrame, key: bytes) -> DataFrame:
    """Every row of ``entries`` and ``visits`` with tokens in place of rep and
    customer ids, and no names or codes.

    Equal ids have equal tokens in both tables and in every run with the same
    ``key``; a NULL id has none.  Only who knows the key can tell an id from its
    token or try ids out, so it must be random and at least 16 bytes long.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    ship_package(entries.sparkSession)

    def shared(rows: DataFrame, source: str, row_id: str) -> DataFrame:
        kept = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in KEPT]
        return rows.select(
            F.lit(source).alias("source"), F.col(row_id).alias("row_id"),
            # Adding zero gives 0.0 and -0.0, which are equal, one text.
            _tokens(key, "rep", F.col("SALES_REP_ID") + F.lit(0.0)).alias("rep_token"),
            _tokens(key, "customer", F.col("CUSTOMER_ID")).alias("customer_token"), *kept,
        )

    return shared(entries, "field_entries", "ENTRY_ID").unionByName(shared(visits, "visit_archive", "VISIT_ID"))


def shareable_history(entries: DataFrame, visits: DataFrame, key: bytes, table_dir: str) -> DataFrame:
    """Write ``without_names`` as the current version of the table in
    ``table_dir`` and return it.  The key is written nowhere."""
    write_new_version(without_names(entries, visits, key), table_dir, uuid.uuid4().hex)
    return read_current(entries.sparkSession, table_dir)


def shareable_history_job(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """``shareable_history`` of the tables in ``base_dir``.  Without a ``key``, a
    new random one is used and forgotten: later copies then have other tokens."""
    key = key or secrets.token_bytes(32)
    return shareable_history(load_entries(spark, base_dir), load_visits(spark, base_dir), key, job_folder(spark, "shareable_history"))
