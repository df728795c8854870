"""The landed runner table: the current row of every runner, stored by event month.

Result files are delivered again and settled again, and choosing a runner's
current row takes all of its columns.  That is done once, when files land.  Jobs
then read only the columns and months that they need.

Landed tables lie below the shared work folder, named by the files they were made
from, so new or changed files land anew and later sessions find what is there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import dates
from paddock.operators import history
from paddock.session import child_paths, file_states, path_exists, scratch_path, work_root
from paddock.sources.tables import MARKET_HISTORY, read_table, table_path

MONTH = history.LANDED_MONTH
LANDED = T.StructType([*MARKET_HISTORY.fields, T.StructField(MONTH, T.StringType())])


def month_manifest(landed: DataFrame) -> DataFrame:
    """Per event month: rows, distinct races and the date range."""
    day = dates.event_date(F.col("local_meeting_date"), F.col("market_start_time"))
    return landed.groupBy(F.col(MONTH)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("win_market_id").alias("distinct_races"),
        F.min(day).alias("min_date"), F.max(day).alias("max_date"))


def land_history(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the current runner rows by event month, and a manifest of the months; returns the rows."""
    rows = history.all_current_rows(read_table(spark, data_dir, "market_history"))
    day = dates.event_date(F.col("local_meeting_date"), F.col("market_start_time"))
    # Months are spread over files of a fair size, whatever the size of a month.
    (rows.select(*MARKET_HISTORY.names, dates.month_key(day).alias(MONTH)).hint("rebalance", MONTH)
     .write.mode("overwrite").partitionBy(MONTH).parquet(f"{out_dir}/runners"))
    month_manifest(read_landed(spark, out_dir)).write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return read_landed(spark, out_dir)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(f"{out_dir}/runners")


def _landed_dir(spark: SparkSession, data_dir: str) -> str:
    """A folder with the landed table of the files as they are now."""
    source = table_path(data_dir, "market_history")
    state = hashlib.sha256(repr((source, sorted(file_states(spark, source)))).encode()).hexdigest()[:24]
    root = f"{work_root(spark)}/landed-{state}"
    # Each attempt has its own folder, so one that was cut short or runs beside this one does no harm.
    for path in sorted(child_paths(spark, root)):
        if path_exists(spark, f"{path}/manifest/_SUCCESS"):
            return path
    path = f"{root}/{scratch_path(spark, 'table').rsplit('/', 1)[1]}"
    land_history(spark, data_dir, path)
    return path


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed runner rows of ``data_dir``, landed now if they aren't yet.

    They have the columns of the raw table and their month, and every operator
    that takes raw rows takes them.
    """
    return read_landed(spark, _landed_dir(spark, data_dir))


def landed_months(spark: SparkSession, data_dir: str) -> list[str]:
    """The event months that hold runners, latest first."""
    manifest = spark.read.parquet(f"{_landed_dir(spark, data_dir)}/manifest")
    return [r[0] for r in manifest.where(F.col(MONTH).isNotNull()).select(MONTH).orderBy(F.desc(MONTH)).collect()]
