"""Current runner rows of the market history and the fields every job derives.

Market result files are re-delivered and re-settled, so a (win_market_id,
selection_id) pair may arrive many times.  The *current* row of a runner is
the one with the latest ``ingested_at``, then the greatest ``source_file``.

The reduction is an aggregate, not a window: Spark combines copies inside
each map task before the shuffle, so a re-delivered file whose copies make up
a large share of the table never lands on one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import dates, keys, odds, text
from paddock.session import scratch_path

KEY = ["win_market_id", "selection_id"]

# The partition column of landed rows, which are current already and have no copies.
LANDED_MONTH = "event_month"

# Raw columns needed to derive the standard runner fields.
CORE_COLUMNS = [
    "local_meeting_date", "market_start_time", "track", "selection_name",
    "race_no", "win_market_name", "win_preplay_last_price_taken", "win_bsp",
    "win_result",
]

UNIFIED_COLUMNS = [
    "race_id", "runner_id", "win_market_id", "selection_id", "event_date",
    "track", "track_name_norm", "state_code", "race_no", "distance",
    "racing_type", "race_type", "tab_number", "selection_name",
    "horse_name_norm", "win_result", "win_bsp", "win_odds",
    "win_preplay_volume", "place_result", "source_file", "ingested_at",
]


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   columns: Iterable[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Remaining ties are broken by the other columns, so the result is
    deterministic.  Implemented as ``max(struct(order..., rest...))`` grouped
    by the key: a partial aggregate runs before the shuffle.
    """
    order = [c for c in order if c not in key]
    rest = [c for c in (columns if columns is not None else df.columns)
            if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(*key).agg(F.max(packed).alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in order + rest]))


def current_rows(market_history: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The current row per runner: the core columns and ``columns`` (None: all).

    Copies of one delivery can share ``ingested_at`` and ``source_file`` yet
    miss different fields.  Among such copies the most complete one wins
    (most non-NULL fields), then the greatest content in column order, so
    every job sees the same current row.  Completeness is counted in the scan.
    Columns after the last wanted one cannot change what the wanted ones hold,
    so they are not shuffled.  NaN counts as NULL, in the choice as in the result.
    Landed rows are passed on as they are.
    """
    outer = [*KEY, "ingested_at", "source_file"]
    body = [c for c in market_history.columns if c not in outer and c != LANDED_MONTH]
    if LANDED_MONTH in market_history.columns:
        return market_history.select(*outer, *dict.fromkeys([*CORE_COLUMNS, *(body if columns is None else columns)]))
    market_history = clean_doubles(market_history)
    wanted = [c for c in dict.fromkeys([*CORE_COLUMNS, *(body if columns is None else columns)]) if c not in outer]
    filled = sum((F.col(c).isNotNull().cast("int") for c in body), F.lit(0))
    staged = market_history.withColumn("_filled", filled)
    compared = body[:1 + max(body.index(c) for c in wanted)]
    return latest_per_key(staged, KEY, ["ingested_at", "source_file", "_filled"], compared).select(*outer, *wanted)


def with_repeats_marked(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """Add the flag ``name``: true for every row whose key comes more than once, and for few others.

    One bit per hashed key, 2**26 in all, goes to every task (8 MB at most), so
    rows are marked where they lie.
    """
    key_hash = F.xxhash64(*key)
    slot = F.pmod(F.col("_hash"), F.lit(1 << 26))
    again = rows.groupBy(key_hash.alias("_hash")).count().where("count > 1")
    bits = (again.groupBy(F.floor(slot / 32768).alias("_part"))
            .agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(32768))).alias("_bits")))
    bit = F.pmod(slot, F.lit(32768))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return (rows.withColumn("_hash", key_hash).withColumn("_part", F.floor(slot / 32768))
            .join(F.broadcast(bits), "_part", "left")
            .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(name)))


def all_current_rows(market_history: DataFrame) -> DataFrame:
    """``current_rows`` with all columns, for whole raw tables.

    Most runners arrive once and are current as they are; only those that may have
    copies are sorted and shuffled to choose among them.
    """
    marked = with_repeats_marked(market_history, KEY, "_repeated")
    once, repeated = (marked.where(c).drop("_repeated") for c in ("not _repeated", "_repeated"))
    return clean_doubles(once).unionByName(current_rows(repeated, None))


def markets_between(market_history: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """All rows of the markets that have any row with an event date from ``start`` to ``end`` (None: open).

    Every current row of those days is among them, so a view of a few days
    reduces their markets only.  Of landed rows, only those days' months are read.  The market ids are stored first: their size
    is then known, and Spark broadcasts them only if they are small.
    """
    if start is None and end is None:
        return market_history
    day = dates.event_date(F.col("local_meeting_date"), F.col("market_start_time"))
    if LANDED_MONTH in market_history.columns:
        months = [(F.col(LANDED_MONTH) >= start[:7]) if start else None, (F.col(LANDED_MONTH) <= end[:7]) if end else None]
        for month in filter(lambda m: m is not None, months):
            market_history = market_history.where(month)
        return market_history.where(dates.between(day, start, end))
    found = market_history.where(dates.between(day, start, end)).select("win_market_id").distinct()
    spark = market_history.sparkSession
    path = scratch_path(spark, "markets")
    found.write.parquet(path)
    return market_history.join(spark.read.parquet(path), "win_market_id", "left_semi")


def clean_doubles(df: DataFrame) -> DataFrame:
    """NaN read as NULL in every DOUBLE column."""
    return df.select(*[
        odds.nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields])


def win_odds(last_price: Column, bsp: Column) -> Column:
    """Last traded price, else starting price; a zero price is missing."""
    w = F.coalesce(odds.nan_to_null(last_price), odds.nan_to_null(bsp))
    return odds.zero_to_null(w)


def with_runner_fields(df: DataFrame) -> DataFrame:
    """Add race/runner keys, event date, normalised names, race number and odds."""
    race_id = keys.race_key(F.col("win_market_id"))
    return (df
            .withColumn("race_id", race_id)
            .withColumn("runner_id", keys.runner_key(race_id, F.col("selection_id")))
            .withColumn("event_date", dates.event_date(F.col("local_meeting_date"),
                                                       F.col("market_start_time")))
            .withColumn("track_name_norm", text.norm_name(F.col("track")))
            .withColumn("horse_name_norm", text.norm_name(F.col("selection_name")))
            .withColumn("race_no", F.coalesce(F.col("race_no"),
                                              text.race_no_from_market_name(F.col("win_market_name"))))
            .withColumn("win_odds", win_odds(F.col("win_preplay_last_price_taken"), F.col("win_bsp"))))


def runners(market_history: DataFrame, columns: Iterable[str] | None = ()) -> DataFrame:
    """Current runner rows, raw or landed, with the standard fields derived, and the further ``columns`` (None: all)."""
    return with_runner_fields(current_rows(market_history, columns))


def not_removed(result: Column) -> Column:
    return ~F.coalesce(F.upper(F.trim(result)) == "REMOVED", F.lit(False))


def unify_history(market_history: DataFrame) -> DataFrame:
    """The landed runner table: one typed, de-duplicated row per runner."""
    return runners(market_history, None).select(*UNIFIED_COLUMNS)
