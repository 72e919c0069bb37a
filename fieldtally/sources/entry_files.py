"""Entries from folders of CSV files.

Exports of different app versions order their columns differently, so each
file's own header says what its columns are.  Files with the same header are
read together, one Spark read for each distinct header.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.schema import ENTRY_COLUMNS, ENTRY_SCHEMA

_TYPES = {f.name: f.dataType for f in ENTRY_SCHEMA.fields}


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """The files at ``path``, a file, folder or pattern, through any of Spark's
    file systems.  Names that begin with ``_`` or ``.`` are not data."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    waiting, files = list(fs.globStatus(where) or []), []
    if not waiting:
        raise FileNotFoundError(path)
    while waiting:
        status = waiting.pop()
        if status.isDirectory():
            waiting += [s for s in fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "_."]
        else:
            files.append(status.getPath().toString())
    return sorted(files)


def _header(spark: SparkSession, file: str) -> tuple[tuple[str, ...], str]:
    """A file's column names and how its lines end; no names if it is empty."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(path)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        lines = jvm.java.util.Scanner(codec.createInputStream(stream) if codec else stream, "UTF-8").useDelimiter("\n")
        line = lines.next() if lines.hasNext() else ""
    finally:
        stream.close()
    names = next(csv.reader([line.rstrip("\r").removeprefix("\ufeff")]), [])
    return tuple(names), "\r\n" if line.endswith("\r") else "\n"


def read_entries_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """The entries of all CSV files at ``path``, one row per record.

    Columns bind by each file's own header; further columns are left out.  An
    empty field is NULL, quoted or not; other text stays as it is, line breaks
    in quoted fields included.  Files that are empty or hold only a header add
    no rows.  A missing path or column is an error at once, text in a number
    column when the rows are read.  With ``infer_schema``, types follow the
    data of the files instead of the entry schema.
    """
    files = _data_files(spark, path)
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    layouts: dict[tuple, list[str]] = defaultdict(list)
    for file, (names, line_end) in zip(files, headers, strict=True):
        missing = [c for c in ENTRY_COLUMNS if c not in names]
        if names and missing:
            raise ValueError(f"{file} has no column {', '.join(missing)}")
        if names:
            layouts[names, line_end].append(file)
    parts = []
    for (names, line_end), group in sorted(layouts.items()):
        reader = spark.read.options(
            header=True, escape='"', mode="FAILFAST", multiLine=True, enforceSchema=True,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
        if line_end == "\n":
            reader = reader.option("lineSep", "\n")
        if infer_schema:
            rows = reader.option("inferSchema", True).csv(group)
        else:
            columns = [T.StructField(f"c{k}", _TYPES.get(n, T.StringType())) for k, n in enumerate(names)]
            rows = reader.schema(T.StructType(columns)).csv(group)
        rows = rows.toDF(*[f"c{k}" for k in range(len(names))])
        kinds = dict(rows.dtypes)
        fields = [(f"c{names.index(c)}", c) for c in ENTRY_COLUMNS]
        parts.append(rows.select(
            *[(F.nullif(F.col(k), F.lit("")) if kinds[k] == "string" else F.col(k)).alias(c) for k, c in fields]
        ))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ENTRY_SCHEMA)
