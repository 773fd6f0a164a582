"""Session settings and small helpers shared by every job."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly. Rule and
# profile tables are configuration, far below this; anything larger is
# joined with a shuffle instead.
BROADCAST_MAX_ROWS = 100_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "folderflow") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming deduplication state (one key per session id) can grow large.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; text and date conversions must be too.

    Also makes sure Python workers can import this package (see
    :func:`ship_package`).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


_SHIPPED: set[str] = set()
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per SparkContext.

    Arrow-batched functions defined here are pickled by reference, so workers
    must import ``folderflow``. An installed package is already importable;
    a source checkout is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir:
        archive_dir = tempfile.mkdtemp(prefix="folderflow-pkg-")
        base = os.path.join(archive_dir, "folderflow")
        shutil.make_archive(base, "zip", os.path.dirname(package_dir), "folderflow")
        sc.addPyFile(base + ".zip")
    _SHIPPED.add(key)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own, which is then recorded in the
    session so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used for intermediate tables that several branches of a job read (the
    session list, the per-session file table, a cycle's plan) and for the
    outcomes of side-effecting stages, so each is computed exactly once: the
    write is a single job, later actions read the files, and a lost
    executor recomputes from them rather than from the start of the job.
    (A reliable ``checkpoint()`` of an uncached frame would run its plan a
    second time to write the checkpoint, repeating side effects.)

    The write's shuffle files are removed as soon as the table stands; Spark
    would otherwise keep them until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "table")
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` wrote, once nothing reads them any more.

    Long jobs write many intermediate tables; without this they would all stay
    on disk until the job ends. Other DataFrames are left alone.
    """
    for table in tables:
        path = _WRITTEN.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    path = os.path.join(shared_dir(spark), "folderflow", f"{label}-{uuid.uuid4().hex}")
    return path


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the join falls back to a
    shuffle and Catalyst/AQE choose the strategy.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
