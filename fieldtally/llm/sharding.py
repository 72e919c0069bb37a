"""Contiguous shards of about equal bytes.

Documents are ordered by doc_id.  The order is cut into ranges; the totals of
earlier ranges plus the running sum inside a range give each document's place
among all bytes, and equal cuts of those bytes are the shards.  So a shard's
size differs from the mean by less than its two outermost documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.prefix import prefix_over_order

#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def balanced_shards(documents: DataFrame, shards: int = 40, with_rows: bool = False) -> DataFrame:
    """Rows (doc_id, size, text_crc32, law, shard, slot, grown_shard), one per
    input row.

    ``size`` is the text's UTF-8 bytes plus 16 (a null text has none), ``slot``
    the document's place in its shard from 0.  The law is always ``bytes``, so
    ``grown_shard`` is null.  Rows without doc_id come last; rows that repeat
    a doc_id are ordered by size and checksum and all placed.  ``with_rows``
    adds the whole row of the input as the struct ``document``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *([F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")] if with_rows else []),
    )
    total = sized.agg(F.sum("size").alias("total")).first()["total"] or 1
    placed = prefix_over_order(
        sized,
        "doc_id",
        descending=False,
        tiebreak=[F.col("size"), F.col("text_crc32")],
        sums={"end": F.col("size"), "position": F.lit(1)},
    )
    middle = (F.col("end") - F.col("size") / 2) / F.lit(total)
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    begins = cut.groupBy("shard").agg(F.min("position").alias("begin"))
    return cut.join(F.broadcast(begins), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("position") - F.col("begin")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *(["document"] if with_rows else []),
    )


def balanced_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` in 40 shards of about equal bytes."""
    return balanced_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), shards=40)
