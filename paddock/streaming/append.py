"""Incremental, restart-safe append of delivered market rows into the runner table.

Market-history files are read as a stream.  Every micro-batch is merged into
the stored runner table by runner key: a row replaces the stored one when
its ``ingested_at`` is later, or equal with a greater ``source_file``; exact
repeats change nothing.  The merge is ``latest_per_key`` over the union of
the stored rows and the batch, so replaying a batch after a restart yields
the same table.

The table is partitioned by event month and only the months a batch touches
are read, merged and rewritten.  The merged months are first written to a folder
of their own beside the table; a run that stops while it replaces partitions
leaves them there, and the next one replaces them again before it reads the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import dates, keys, odds
from paddock.operators.history import clean_doubles, latest_per_key
from paddock.operators.upsert import current_version, log_version
from paddock.session import path_exists
from paddock.sources.tables import MARKET_HISTORY

KEY = ["runner_id"]
ORDER = ["ingested_at", "source_file"]
COLUMNS = ["runner_id", "win_market_id", "selection_id", "win_result", "win_bsp", "source_file",
           "ingested_at"]


BODY = [c for c in MARKET_HISTORY.fieldNames()
        if c not in ("win_market_id", "selection_id", "ingested_at", "source_file")]


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Raw delivered rows with runner key, completeness count and a start month.

    The whole raw row is kept so that ties between copies of one delivery
    are broken exactly as the batch current-row rule does (most complete
    copy, then content order).
    """
    race_id = keys.race_key(F.col("win_market_id"))
    start_date = dates.local_date(F.col("market_start_time"))
    filled = sum((F.col(c).isNotNull().cast("int") for c in BODY), F.lit(0))
    return clean_doubles(rows).select(
        keys.runner_key(race_id, F.col("selection_id")).alias("runner_id"), "win_market_id",
        "selection_id", "ingested_at", "source_file", filled.alias("_filled"), *BODY,
        F.coalesce(dates.month_key(start_date), F.lit("unknown")).alias("event_month"))


def _replace_months(spark: SparkSession, table_dir: str, merge: int) -> None:
    """Put the months of a finished merge into the table and log it; safe to repeat."""
    merges = f"{table_dir}-merges"
    (spark.read.parquet(f"{merges}/v={merge}").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_month").parquet(table_dir))
    log_version(spark, merges, merge)


def _stored(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The table, if there is one, after completing an interrupted merge; and the next merge's number."""
    merges = f"{table_dir}-merges"
    following = (current_version(spark, merges) or 0) + 1
    if path_exists(spark, f"{merges}/v={following}/_SUCCESS"):
        _replace_months(spark, table_dir, following)
        following += 1
    return (spark.read.parquet(table_dir) if path_exists(spark, table_dir) else None), following


def merge_batch(spark: SparkSession, batch: DataFrame, table_dir: str) -> list[str]:
    """Merge one batch of raw rows into the month-partitioned runner table; returns the months it touched.

    A runner keeps the partition it was first stored in (looked up from the
    key column), and new keys take the earliest month among their copies, so
    every copy of a key is merged in one partition.
    """
    rows = keyed_rows(batch).withColumn(
        "event_month", F.min("event_month").over(Window.partitionBy(*KEY)))
    stored, merge = _stored(spark, table_dir)
    if stored is not None:
        homes = stored.select(*KEY, F.col("event_month").alias("_home")).distinct()
        rows = (rows.join(homes, KEY, "left")
                .withColumn("event_month", F.coalesce("_home", "event_month")).drop("_home"))
    months = [r[0] for r in rows.select("event_month").distinct().collect()]
    if not months:
        return months
    both = rows
    if stored is not None:
        both = stored.filter(F.col("event_month").isin(months)).select(*rows.columns).unionByName(rows)
    merged = latest_per_key(both, KEY + ["event_month"], ORDER + ["_filled"],
                            ["win_market_id", "selection_id", *BODY]).select(*rows.columns)
    merged.write.mode("overwrite").parquet(f"{table_dir}-merges/v={merge}")
    _replace_months(spark, table_dir, merge)
    return months


def start_append_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from Parquet market files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(MARKET_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _batch_id: merge_batch(spark, df, table_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_runner_table(spark: SparkSession, table_dir: str) -> DataFrame:
    t = spark.read.parquet(table_dir)
    return t.withColumn("win_bsp", odds.nan_to_null(F.col("win_bsp"))).select(*COLUMNS)
