"""Running totals per horse, stored by day, so that a new day's features need no earlier race.

``cycles`` holds each runner's last run and number of spells, ``careers`` the sums
behind each horse's rating.  Totals are stored as they stand before a day.  A
log names the stored ones in order; a line without a day in it voids all lines above it, which
is how a change to an earlier day is noted before it is made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import dates
from paddock.operators import current, history, horse, market
from paddock.session import path_exists

TABLES = ("cycles", "careers")
LOG = "version long, before date"


def add_days(market_history: DataFrame, earlier: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The totals after the given runners, all of them later than those in ``earlier``."""
    rows = horse.result_rows(market_history).where("event_date is not null")
    runs = market.horse_cycle(rows.select("selection_id", "win_market_id", "event_date"), "selection_id",
                              ["event_date", "win_market_id"], earlier and earlier["cycles"])
    cycles = runs.select("selection_id", F.col("event_date").alias("last_run"), F.col("is_spell").alias("spells"))
    careers = horse.career_sums(rows, ["horse_name_norm"])
    if earlier:
        cycles, careers = cycles.unionByName(earlier["cycles"]), careers.unionByName(earlier["careers"])
    return {"cycles": cycles.groupBy("selection_id").agg(F.max("last_run").alias("last_run"), F.sum("spells").alias("spells")),
            "careers": careers.groupBy("horse_name_norm").agg(*[F.sum(c).alias(c) for c in horse.CAREER_SUMS])}


def _log(spark: SparkSession, root: str) -> list[tuple[int, dt.date | None]]:
    """The log in order: one line per stored day or change of an earlier one."""
    return sorted(map(tuple, spark.read.schema(LOG).parquet(f"{root}/log").collect()),
                  key=lambda line: line[0]) if path_exists(spark, f"{root}/log") else []


def _note(spark: SparkSession, root: str, version: int, before: dt.date | None) -> None:
    spark.createDataFrame([(version, before)], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def void(spark: SparkSession, root: str) -> None:
    """Note that an earlier day is about to change, so that the next update starts afresh."""
    log = _log(spark, root)
    _note(spark, root, log[-1][0] + 1 if log else 0, None)


def _store(spark: SparkSession, new: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    for name, table in new.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    return _stored(spark, path)


def _stored(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}") for name in TABLES}


def update_features(spark: SparkSession, market_history: DataFrame, day: str, root: str, features: str) -> None:
    """Bring the stored features up to ``day``, the last one of the landed rows.

    Only runners since the last stored totals are read, and only their days'
    features written.  Without valid totals all days are built.
    """
    def between(start: dt.date | None, end: dt.date) -> DataFrame:
        return history.markets_between(market_history, start and start.isoformat(), end.isoformat())

    one, today, log = dt.timedelta(days=1), dt.date.fromisoformat(day), _log(spark, root)
    version = log[-1][0] + 1 if log else 0
    voided = max((v for v, before in log if before is None), default=-1)
    known = [(before, v) for v, before in log if v > voided and before <= today]
    if not known:
        # Every task holds runners of all days; brought together first, a day takes few files.
        (current.known_features(market_history).hint("rebalance", "event_date")
         .write.mode("overwrite").partitionBy("event_date").parquet(features))
        _store(spark, add_days(between(None, today - one)), f"{root}/{version}")
        _note(spark, root, version, today)
        return
    since, stored = max(known)
    totals, event_date = _stored(spark, f"{root}/{stored}"), dates.event_date(F.col("local_meeting_date"), F.col("market_start_time"))
    # The days after the last stored totals: one, unless days were missed.
    later = [since] if since == today else sorted(
        r[0] for r in between(since + one, today).select(event_date).distinct().collect())
    for d in later:
        if d > since:
            totals = _store(spark, add_days(between(since, d - one), totals), f"{root}/{version}")
        (current.known_features_after(between(d, d), totals).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(features))
        if d > since:
            _note(spark, root, version, d)
            since, version = d, version + 1
