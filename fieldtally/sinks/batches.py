"""Idempotent micro-batch outputs for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure.  Each
batch is therefore written to its own new folder ``batch-<id>-<token>``;
a batch that already has a complete folder (one with ``_SUCCESS``) is not
written again, and readers take exactly one complete folder per batch id.
Nothing is ever deleted or overwritten, so a restart can neither lose nor
double a batch.

A long-running log is compacted from time to time: the merged content of all
batches up to some id is written as a versioned ``_base`` table, and readers
take the base plus the batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> the complete folder chosen for it."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return {}
    chosen: dict[int, str] = {}
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not name.startswith("batch-") or not status.isDirectory():
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch_id = int(name[len("batch-"):].split("-", 1)[0])
        path = status.getPath().toString()
        if batch_id not in chosen or path < chosen[batch_id]:
            chosen[batch_id] = path
    return chosen


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless that batch is already complete."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, root):
        return
    path = f"{root.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)


def _base(spark: SparkSession, root: str):
    """The newest compacted base of the log and the last batch id it holds."""
    from fieldtally.sinks.versioned import current_version, read_current

    table = f"{root.rstrip('/')}/_base"
    version = current_version(spark, table)
    if version is None:
        return None, -1
    return read_current(spark, table), int(version)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All complete batches under ``root`` (one folder per batch id, or the
    compacted base and the batches after it), with a ``_batch`` column; an
    empty frame of ``schema`` when there are none."""
    base, upto = _base(spark, root)
    paths = [p for b, p in sorted(committed_batches(spark, root).items()) if b > upto]
    parts = [] if base is None else [base]
    if paths:
        parts.append(spark.read.parquet(*paths))
    if not parts:
        empty = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
        return spark.createDataFrame([], empty)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact_batches(spark: SparkSession, root: str, schema: T.StructType, upto: int, merge) -> None:
    """Write the merged content of batches up to ``upto`` as the log's base.

    ``merge`` turns the log's rows into the equivalent smaller set of rows
    (for example the latest row per key, or sums per key).
    """
    from fieldtally.sinks.versioned import has_version, write_new_version

    table = f"{root.rstrip('/')}/_base"
    version = f"{upto:012d}"
    if has_version(spark, table, version):
        return
    rows = read_batches(spark, root, schema).where(F.col("_batch") <= upto)
    merged = merge(rows).withColumn("_batch", F.lit(upto).cast("long"))
    write_new_version(merged, table, version)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For every key, the row from the latest batch that updated it."""
    values = [c for c in updates.columns if c not in keys and c != "_batch"]
    picked = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
