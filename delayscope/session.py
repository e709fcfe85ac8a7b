"""Session helpers: a configured local session for tests and tools, and the
shared checkpoint folder used to cut lineage on long jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "delayscope") -> SparkSession:
    """A local session with the settings the library expects: ANSI mode, UTC, AQE on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster, set to a fresh scratch
    folder only when the session leaves it unset (local runs and tests)."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="delayscope-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's (possibly shared) file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def input_key(spark: SparkSession, root: str) -> tuple:
    """What stored results of the tables under `root` are kept by: the application,
    the folder, and each table's size, files and time of change. New data in the
    folder gives another key."""
    p = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = []
    for status in fs.listStatus(p):
        size = fs.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), status.getModificationTime(), size.getLength(), size.getFileCount()))
    return spark.sparkContext.applicationId, root, tuple(sorted(tables))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the session's file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a fresh folder in the shared checkpoint folder and
    read it back, so that later reads are pruned to the columns and rows they need."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    return os.path.join(ensure_checkpointing(spark), name)
