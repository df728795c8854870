"""Latest price per runner and day from order-book polls read as a stream.

Event time is the poll's ``fetched_at``; polls more than ten minutes behind
the newest poll seen may be dropped by the watermark.  The day (UTC date of
the poll) is part of the grouping key through a one-day event-time window,
so the state of a day is evicted once the watermark passes its end.

Each micro-batch emits the updated rows (update mode) into a folder of its own,
written with overwrite: a batch replayed after a restart rewrites the same
folder.  The table view keeps the latest row per key, so copies do no harm.

Every ``merge_every`` batches make a round, at whose end their rows are merged:
days that have ended go to one folder for good, the latest rows of open days
to another.  Folders of batches and of open days are used again two rounds
later.  So their number stays the same however long the stream runs, and a reader
has a whole round to finish before what it reads is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import dates
from paddock.operators.history import latest_per_key
from paddock.operators.upsert import current_version, log_version
from paddock.session import child_paths, path_exists
from paddock.sources import book
from paddock.sources.tables import BOOK_SNAPSHOTS

LATENESS = "10 minutes"
KEY = ["day", "market_id", "selection_id"]
COLUMNS = ["day", "market_id", "selection_id", "fetched_at", "snapshot_id", "win_odds",
           "runner_status", "market_status"]
MERGE_EVERY = 100
TURNS = 3


def latest_by_day(polls: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming (or batch) aggregate: latest poll values per (day, market, runner)."""
    rows = book.runner_rows(polls).withWatermark("fetched_at", lateness)
    latest = rows.groupBy(F.window("fetched_at", "1 day").alias("w"), "market_id", "selection_id").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "win_odds", "runner_status",
                       "market_status")).alias("r"))
    return latest.select(dates.local_date(F.col("w.start"), 0).alias("day"), "market_id",
                         "selection_id", "r.fetched_at", "r.snapshot_id", "r.win_odds",
                         "r.runner_status", "r.market_status")


def store_batch(spark: SparkSession, rows: DataFrame, out_dir: str, batch_id: int,
                merge_every: int = MERGE_EVERY, lateness: str = LATENESS) -> None:
    """Write a batch's rows, and merge the round that it ends; safe to repeat."""
    turn, place = divmod(batch_id, merge_every)
    recent = f"{out_dir}/recent/{turn % TURNS}"
    if place == 0:
        # Replaces the whole folder, and with it the batches of an earlier round.
        rows.withColumn("place", F.lit(0)).write.mode("overwrite").partitionBy("place").parquet(recent)
    else:
        rows.write.mode("overwrite").parquet(f"{recent}/place={place}")
    if place == merge_every - 1:
        merge_round(spark, out_dir, turn, lateness)


def merge_round(spark: SparkSession, out_dir: str, turn: int, lateness: str = LATENESS) -> None:
    """Merge a round's batches with the open days before it, and keep the days that have ended apart."""
    rows = _latest(_read(spark, [f"{out_dir}/open/{(turn - 1) % TURNS}"] if turn else [],
                         f"{out_dir}/recent/{turn % TURNS}"))
    open_dir = f"{out_dir}/open/{turn % TURNS}"
    # A late poll may still reach a day that has ended: it is then merged again, and the latest row counts.
    newest = rows.select(F.max("fetched_at")).scalar()
    ended = F.col("day") + F.expr("interval 1 day") + F.expr(f"interval {lateness}") < newest
    rows.where(ended).write.mode("append").parquet(f"{out_dir}/ended")
    rows.where(~ended).write.mode("overwrite").parquet(open_dir)
    log_version(spark, f"{out_dir}/rounds", turn)


def start_latest_odds_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             merge_every: int = MERGE_EVERY):
    """Start the stream from Parquet poll files under ``source`` (a folder or glob); one checkpoint per ``out_dir``."""
    reader = spark.readStream.schema(BOOK_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (latest_by_day(reader.parquet(source)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: store_batch(df.sparkSession, df, out_dir, batch_id, merge_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read(spark: SparkSession, folders: list[str], recent: str) -> DataFrame:
    """Rows of some folders and of a round's batches, as far as there are any."""
    batches = [p for p in child_paths(spark, recent) if "/place=" in p]
    found = [p for p in folders if path_exists(spark, p)] + batches
    schema = latest_by_day(spark.createDataFrame([], BOOK_SNAPSHOTS)).schema
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, KEY, ["fetched_at", "snapshot_id"], COLUMNS).select(*COLUMNS)


def read_latest_odds(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's table: the latest row of each (day, market, runner)."""
    merged = current_version(spark, f"{out_dir}/rounds")
    following = 0 if merged is None else merged + 1
    folders = [] if merged is None else [f"{out_dir}/ended", f"{out_dir}/open/{merged % TURNS}"]
    return _latest(_read(spark, folders, f"{out_dir}/recent/{following % TURNS}"))
