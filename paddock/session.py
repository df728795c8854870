"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "paddock", checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every paddock job assumes.

    UTC session time (dates derived from instants never depend on the host),
    adaptive execution with skew-join splitting and partition coalescing, and
    Arrow for the few pandas steps.  The web UI stays off.  ``checkpoint_dir``
    names the shared work folder when the cluster does not already set
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory is not None:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage intermediate
    tables write below it.  A cluster names a shared, fault-tolerant folder
    here; the library never invents a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and staged tables")
        # Local mode: driver and executors share this machine, so a fresh
        # folder in the system temp location is the shared work folder.
        root = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the work root, unique to this call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared work folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The path and the file system that it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names; other errors are raised."""
    where, store = _file_system(spark, path)
    return store.exists(where)


def child_paths(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder; nothing if there is no such folder."""
    where, store = _file_system(spark, path)
    return [f.getPath().toString() for f in store.listStatus(where)] if store.exists(where) else []


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of change of a file or of every file below a folder."""
    where, store = _file_system(spark, path)
    found, files = [], store.listFiles(where, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext checkpoint at the shared work root."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
