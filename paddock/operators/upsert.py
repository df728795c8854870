"""Keyed upserts and a small versioned table for idempotent daily appends.

An upsert never rewrites a folder it is reading: each commit writes a new
version folder, then appends one row to the table's version log.  Readers
take the newest logged version, so a job stopped between the two steps left
an invisible folder that the rerun simply overwrites - the rerun is a no-op
on the visible tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.history import latest_per_key
from paddock.session import path_exists

KEEP_MODES = ("latest", "existing")


def upsert(stored: DataFrame, batch: DataFrame, key: list[str], order: list[str],
           keep: str = "latest") -> DataFrame:
    """Merge ``batch`` into ``stored`` by ``key``.

    keep='latest': the batch's newest row per key (by ``order``) replaces the
    stored row.  keep='existing': stored rows stay; only new keys are added.
    Applying the same batch twice gives the same result as applying it once.
    """
    if keep not in KEEP_MODES:
        raise ValueError(f"keep must be one of {KEEP_MODES}")
    newest = latest_per_key(batch, key, order, [c for c in stored.columns])
    newest = newest.select(*stored.columns)
    if keep == "latest":
        return stored.join(newest.select(*key), key, "left_anti").unionByName(newest)
    return stored.unionByName(newest.join(stored.select(*key), key, "left_anti"))


def change_counts(stored: DataFrame, batch: DataFrame, key: list[str], order: list[str],
                  keep: str = "latest") -> DataFrame:
    """Inserted and updated key counts that ``upsert`` would produce."""
    newest = latest_per_key(batch, key, order, [c for c in stored.columns]).select(*stored.columns)
    old = stored.select(*key, F.struct(*[c for c in stored.columns if c not in key]).alias("_old"))
    new = newest.select(*key, F.struct(*[c for c in stored.columns if c not in key]).alias("_new"))
    j = new.join(old, key, "left")
    updated = (F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))) \
        if keep == "latest" else F.lit(False)
    return j.agg(F.count_if(F.col("_old").isNull()).alias("inserted"),
                 F.count_if(updated).alias("updated"))


def _log_path(root: str) -> str:
    return f"{root}/_versions"


def current_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version number of a versioned table, or None."""
    if not path_exists(spark, _log_path(root)):
        return None
    row = spark.read.parquet(_log_path(root)).agg(F.max("version")).first()
    return None if row is None or row[0] is None else int(row[0])


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    v = current_version(spark, root) if version is None else version
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def commit_version(spark: SparkSession, df: DataFrame, root: str, version: int) -> None:
    """Write version ``version`` and log it; safe to repeat after a failure."""
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    log_version(spark, root, version)


def log_version(spark: SparkSession, root: str, version: int) -> None:
    """Make a written version the current one; repeating it changes nothing."""
    if current_version(spark, root) != version:
        spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(_log_path(root))
