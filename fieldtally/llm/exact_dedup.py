"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every partition sorts the 48-bit hashes of its texts and sends each owner the
ones in its range, as Golomb-Rice coded gaps of about four bytes.  The owner
answers with one bit per hash: seen elsewhere or not.  Only texts with such a
hash, or with one that repeats inside the partition, are suspects; they alone
are shuffled, and grouped by their full normalised text, so a shared hash joins
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.exchange import golomb_decode, golomb_encode
from fieldtally.llm.marks import mark_table, marks_of
from fieldtally.session import ship_package

HASH_BITS = 48


def _send(owners: int):
    span = -(-(1 << HASH_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [batch["hash"].to_numpy() for batch in batches]
        if not hashes:
            return
        values, counts = np.unique(np.concatenate(hashes), return_counts=True)
        cuts = np.searchsorted(values, np.arange(owners + 1) * span)
        used = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[k], cuts[k + 1]) for k in used]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(used.astype(np.int32)),
                pa.array([golomb_encode(values[p]) for p in parts], pa.binary()),
                pa.array([np.packbits(counts[p] > 1).tobytes() for p in parts], pa.binary()),
            ],
            names=["owner", "code", "repeated"],
        )

    return send


def _answer(messages: pa.Table) -> pa.Table:
    """Tell every sender which of its hashes other senders have too."""
    values = [golomb_decode(code.as_py()) for code in messages["code"]]
    found, counts = np.unique(np.concatenate(values), return_counts=True)
    shared = found[counts > 1]
    bits = [np.packbits(np.isin(v, shared)).tobytes() for v in values]
    return pa.table({"sender": messages["sender"], "owner": messages["owner"], "elsewhere": pa.array(bits, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for code, repeated, elsewhere in zip(batch["code"], batch["repeated"], batch["elsewhere"], strict=True):
            values = golomb_decode(code.as_py())
            marks = np.frombuffer(repeated.as_py(), np.uint8) | np.frombuffer(elsewhere.as_py(), np.uint8)
            chosen = values[np.unpackbits(marks, count=len(values)).astype(bool)]
            yield pa.RecordBatch.from_arrays([pa.array(chosen)], names=["hash"])


def _marked(table: np.ndarray):
    """Whether a hash may be a suspect's (see ``marks``)."""

    def marked(hashes: pd.Series) -> pd.Series:
        return pd.Series(marks_of(table, hashes.to_numpy().astype(np.uint64) << np.uint64(64 - HASH_BITS)) > 0)

    return F.pandas_udf(marked, "boolean")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, keep_id, group_size, kept, text_sha256), one per input row.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as an empty one.  The largest doc_id of equal texts stays.  A row
    without doc_id stays only if no equal text has one; rows that repeat both
    the id and the text share their fate and all count in ``group_size``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("text"), 64 - HASH_BITS)
    )
    sent = (
        docs.select("hash")
        .mapInArrow(_send(owners), "owner int, code binary, repeated binary")
        .withColumn("sender", F.monotonically_increasing_id())
        .persist()
    )
    answers = sent.select("sender", "owner", "code").groupBy("owner").applyInArrow(
        _answer, "sender long, owner int, elsewhere binary"
    )
    suspects = sent.join(answers, ["sender", "owner"]).select("code", "repeated", "elsewhere")
    suspects = suspects.mapInArrow(_suspects, "hash long").distinct()
    table = mark_table(suspects.select(F.shiftleft("hash", 64 - HASH_BITS).alias("key"), F.lit(1).alias("marks")))
    checked = docs.withColumn("suspect", _marked(table)("hash")).withColumn("sha", F.sha2("text", 256))
    alone = checked.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    equal = checked.where("suspect").select("doc_id", "text", "sha")
    groups = equal.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = equal.join(groups, "text").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha"
    )
    sent.unpersist()
    return alone.unionAll(grouped).withColumnRenamed("sha", "text_sha256")


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
