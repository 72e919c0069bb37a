"""A table folder whose current version is switched in one step.

Each version is written completely to its own new sub-folder
``v=<version>~<token>``; only then is a commit marker created under
``_commits`` (a new file whose name sorts after all earlier ones and names
the folder).  Readers follow the newest marker, so they never see a
half-written table; a write that died before its marker is simply never
read; and nothing already written is ever removed or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _commits(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    """(version, folder) of every commit, oldest first."""
    jvm, fs, commits = _fs(spark, f"{table_dir.rstrip('/')}/_commits")
    if not fs.exists(commits):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits))
    out = []
    for name in names:
        if "-" not in name or "~" not in name:
            continue
        version_token = name.split("-", 1)[1]
        version = version_token.rsplit("~", 1)[0]
        out.append((version, f"{table_dir.rstrip('/')}/v={version_token}"))
    return out


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_new_version(df: DataFrame, table_dir: str, version: str, write=_write_parquet) -> str:
    """Write ``df`` as version ``version`` (a new folder) and make it current.
    ``write(df, path)`` writes the files, Parquet by default."""
    spark = df.sparkSession
    table_dir = table_dir.rstrip("/")
    token = uuid.uuid4().hex
    path = f"{table_dir}/v={version}~{token}"
    write(df, path)
    jvm, fs, marker = _fs(spark, f"{table_dir}/_commits/{time.time_ns():020d}-{version}~{token}")
    fs.create(marker, False).close()
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The version named by the newest commit marker, or None."""
    commits = _commits(spark, table_dir)
    return commits[-1][0] if commits else None


def has_version(spark: SparkSession, table_dir: str, version: str) -> bool:
    """True when ``version`` has been committed."""
    return any(v == version for v, _ in _commits(spark, table_dir))


def read_version(spark: SparkSession, table_dir: str, version: str) -> DataFrame:
    folders = [f for v, f in _commits(spark, table_dir) if v == version]
    if not folders:
        raise FileNotFoundError(f"version {version} is not committed under {table_dir}")
    return spark.read.parquet(folders[-1])


def current_path(spark: SparkSession, table_dir: str) -> str:
    """The folder of the current version."""
    commits = _commits(spark, table_dir)
    if not commits:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return commits[-1][1]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, table_dir))
