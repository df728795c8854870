"""Daily upsert of delivered runner rows into the stored star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import dates, keys
from paddock.operators import history, star, upsert
from paddock.sources.tables import read_table

RUNNER_KEY = ["runner_id"]
ORDER = ["ingested_at", "source_file"]
APPEND_COLUMNS = ["runner_id", "race_id", "event_date", "selection_id", "win_result", "win_bsp",
                  "ingested_at"]


def raw_event_date() -> Column:
    return dates.event_date(F.col("local_meeting_date"), F.col("market_start_time"))


def keyed_raw(market_history: DataFrame) -> DataFrame:
    """Raw delivered rows with runner keys and event date (repeats kept)."""
    race_id = keys.race_key(F.col("win_market_id"))
    return market_history.select(
        "*", race_id.alias("race_id"), keys.runner_key(race_id, F.col("selection_id")).alias("runner_id"),
        raw_event_date().alias("event_date"))


def latest_day(market_history: DataFrame) -> Column:
    """The most recent event date delivered (lazy scalar)."""
    return keyed_raw(market_history).select(F.max("event_date")).scalar()


def stored_before(market_history: DataFrame, day: Column) -> DataFrame:
    """The stored runner table as of ``day``: current rows of earlier events."""
    rn = history.runners(market_history, None).filter(F.col("event_date") < day)
    return rn.select(*APPEND_COLUMNS, "source_file")


def day_batch(market_history: DataFrame, day: Column) -> DataFrame:
    """Every delivered row of ``day``, repeats included."""
    raw = keyed_raw(market_history).filter(F.col("event_date") == day)
    return history.clean_doubles(raw).select(*APPEND_COLUMNS, "source_file")


def append_day(spark: SparkSession, data_dir: str, day: str | None = None,
               keep: str = "latest") -> DataFrame:
    """The runner table after upserting one day's delivered rows into it."""
    mh = read_table(spark, data_dir, "market_history")
    d = F.lit(day).cast("date") if day is not None else latest_day(mh)
    merged = upsert.upsert(stored_before(mh, d), day_batch(mh, d), RUNNER_KEY, ORDER, keep)
    return merged.select(*APPEND_COLUMNS)


def append_day_to_store(spark: SparkSession, batch_rows: DataFrame, store_root: str,
                        keep: str = "latest") -> DataFrame:
    """Upsert delivered raw rows into the stored meetings, races and runners tables.

    Each table is a versioned folder below ``store_root``; the new versions
    are written and logged only after all three are computed from the old
    ones.  Returns inserted and updated counts per table.
    """
    new_tables = star.star_tables(batch_rows)
    keys_of = {"meetings": ["meeting_id"], "races": ["race_id"], "runners": ["runner_id"]}
    order_of = {"meetings": ["meeting_id"], "races": ["race_id"], "runners": ["ingested_at", "source_file"]}
    reports = []
    merged = {}
    for name, df in new_tables.items():
        root = f"{store_root}/{name}"
        old = upsert.read_version(spark, root)
        version = upsert.current_version(spark, root)
        if old is None:
            merged[name] = (df, 0)
            counts = df.agg(F.count(F.lit(1)).alias("inserted"), F.lit(0).cast("bigint").alias("updated"))
        else:
            old = old.select(*df.columns)
            merged[name] = (upsert.upsert(old, df, keys_of[name], order_of[name], keep), version + 1)
            counts = upsert.change_counts(old, df, keys_of[name], order_of[name], keep)
        reports.append(counts.select(F.lit(name).alias("table_name"), "inserted", "updated"))
    # Materialise the counts before any version moves, then commit.
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    rows = report.collect()
    for name, (df, version) in merged.items():
        upsert.commit_version(spark, df, f"{store_root}/{name}", version)
    return spark.createDataFrame(rows, "table_name string, inserted long, updated long")
