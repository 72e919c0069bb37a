"""Session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "fieldtally", memory: str = "8g"
) -> SparkSession:
    """A local session with settings that suit these reports.

    On a cluster, build the session with the cluster's own settings instead;
    the reports never depend on them (results are time-zone independent and
    no option changes semantics).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and outputs under it, so every
    executor can reach them.  A local session without the setting gets a
    fresh temporary folder; a cluster without it is refused, because a
    machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fieldtally-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder of ``job`` under the shared root, the same in every run."""
    return f"{checkpoint_root(spark).rstrip('/')}/fieldtally/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique (not yet created) folder for one run of ``job`` under
    the shared root."""
    return f"{job_folder(spark, job)}/{uuid.uuid4().hex}"


def stored_step(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them from there.

    The shuffle files behind them are deleted as soon as the rows are written,
    not when the driver happens to collect garbage, so a job of several steps
    holds those of one step at a time.
    """
    conf, cleanup = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(cleanup, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_with(result: DataFrame, *used: DataFrame) -> DataFrame:
    """Release cached tables as soon as ``result``, which reads them, is no
    longer in use.  ``used`` may also name results that hold such tables."""
    for table in used:
        weakref.finalize(result, _release, table).atexit = False
    return result


def _release(table: DataFrame) -> None:
    if table.sparkSession.sparkContext._jsc is not None:  # the session may have ended before
        table.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python on executors (pandas UDFs, grouped pandas
    functions) call this; it zips the package and adds it with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(here):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(here)))
    target_dir = tempfile.mkdtemp(prefix="fieldtally-pkg-")
    target = os.path.join(target_dir, "fieldtally.zip")
    with open(target, "wb") as out:
        out.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
