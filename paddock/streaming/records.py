"""Every horse's running record, kept current as results arrive, repeat or are corrected.

A batch of results is merged into the stored runner table, which rewrites only
the months it touches.  Those months are then summed up again, to one row per
horse and month, and the records follow from these sums: earlier races are never
read again.  As sums are replaced and not adjusted, a corrected or repeated result
counts once, in its current form, in whatever order results arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import odds
from paddock.operators import history
from paddock.operators.upsert import current_version, log_version
from paddock.sources.tables import MARKET_HISTORY
from paddock.streaming import append

BREAK_DAYS = 90
MONTHS = ("horse_name_norm string, starts long, wins long, places long, odds_sum double, "
          "runs array<struct<event_date: date, starts: long>>, event_month string")
# Record folders are used in turn, so that readers of the last one aren't disturbed.
FOLDERS = 3


def month_sums(runners: DataFrame) -> DataFrame:
    """Starts, wins, places and odds per horse and month of stored runner rows, with the starts of each day.

    Valid starts have a horse name and a starting price above 1; a place is a
    win or a price below 5.  The other rows stay as a row without a name, so that
    a month whose starts all became invalid still replaces its old sums.
    """
    month, price = history.LANDED_MONTH, F.col("win_bsp")
    valid = F.coalesce(F.col("horse_name_norm").isNotNull() & (price > 1.0), F.lit(False))
    won = odds.won_flag(F.col("win_result"))
    rows = history.runners(runners, [month]).select(
        month, "event_date", F.when(valid, F.col("horse_name_norm")).alias("horse_name_norm"),
        valid.cast("int").alias("start"), F.when(valid, won).alias("won"),
        F.when(valid, ((won == 1) | (price < 5.0)).cast("int")).alias("placed"), F.when(valid, price).alias("odds"))
    # Summed by day first: a month's list then holds a day once, however many runners share a name.
    days = rows.groupBy(month, "horse_name_norm", "event_date").agg(
        F.sum("start").alias("starts"), F.sum("won").alias("wins"), F.sum("placed").alias("places"),
        F.sum("odds").alias("odds_sum"))
    return days.groupBy(month, "horse_name_norm").agg(
        *[F.sum(c).alias(c) for c in ("starts", "wins", "places", "odds_sum")],
        F.collect_list(F.struct("event_date", "starts")).alias("runs"))


def _since_break(runs: Column) -> Column:
    """The starts since the latest break, given the starts per day in order of days."""
    def add(state: Column, day: Column) -> Column:
        fresh = F.coalesce(F.date_diff(day["event_date"], state["last"]) >= BREAK_DAYS, F.lit(False))
        return F.struct(day["event_date"].alias("last"),
                        (F.when(fresh, F.lit(0)).otherwise(state["starts"]) + day["starts"]).alias("starts"))
    start = F.struct(F.lit(None).cast("date").alias("last"), F.lit(0).cast("long").alias("starts"))
    return F.aggregate(runs, start, add, lambda state: state["starts"])


def horse_records(months: DataFrame) -> DataFrame:
    """One record per horse from its sums per month."""
    total = months.where("horse_name_norm is not null").groupBy("horse_name_norm").agg(
        *[F.sum(c).alias(f"total_{c}") for c in ("starts", "wins", "places")], F.sum("odds_sum").alias("odds_sum"),
        F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs"))
    return total.select("horse_name_norm", "total_starts", "total_wins", "total_places",
                        (F.col("odds_sum") / F.col("total_starts")).alias("avg_odds"),
                        F.element_at("runs", -1)["event_date"].alias("last_run"),
                        _since_break(F.col("runs")).alias("runs_in_prep"))


def update_records(spark: SparkSession, batch: DataFrame, store: str, batch_id: int) -> None:
    """Take one batch of delivered results into the store; repeating a batch changes nothing."""
    months = append.merge_batch(spark, batch, f"{store}/runners")
    if not months:
        return
    changed = spark.read.parquet(f"{store}/runners").where(F.col(history.LANDED_MONTH).isin(months))
    (month_sums(changed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(history.LANDED_MONTH).parquet(f"{store}/months"))
    records = horse_records(spark.read.schema(MONTHS).parquet(f"{store}/months"))
    records.write.mode("overwrite").parquet(f"{store}/records/{batch_id % FOLDERS}")
    log_version(spark, f"{store}/records", batch_id)


def start_horse_record_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from Parquet result files under ``source`` (a folder or glob); one checkpoint per store."""
    reader = spark.readStream.schema(MARKET_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: update_records(df.sparkSession, df, store, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_horse_records(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/records/{current_version(spark, f'{store}/records') % FOLDERS}")
