"""Per-market windows and per-horse preparation cycles.

Race-level windows share one partitioning (the market id), so they cost one
exchange; a race holds a bounded number of runners.  Per-horse running
values use bucketed prefix aggregates over (horse, week) instead of one
window per horse, so a horse with a very long history spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import odds
from paddock.operators import history, ranking

# Result texts read as a win for the market-only label.
WIN_WORDS = ["winner", "win", "won", "1", "true", "yes"]


def is_win_text(result: Column) -> Column:
    return F.coalesce(F.lower(F.trim(result)).isin(*WIN_WORDS), F.lit(False))


def market_features(market_history: DataFrame) -> DataFrame:
    """Implied probability, odds rank, overround and win label per runner.

    Uses the meeting date as given (rows without one are dropped).  When no
    row in the input carries a win marker at all, the favourite (odds rank 1)
    is labelled the winner instead.
    """
    rn = history.runners(market_history, ["win_preplay_volume"])
    kept = rn.filter(F.col("local_meeting_date").isNotNull()
                     & F.coalesce(F.trim(F.col("selection_name")) != "", F.lit(True)))
    o = F.col("win_bsp")
    market = Window.partitionBy("win_market_id")
    by_odds = market.orderBy(o.asc_nulls_last(), F.col("selection_id").asc())
    base = kept.select(
        F.col("local_meeting_date").alias("event_date"),
        F.col("win_market_id").alias("market_id"), "selection_id",
        F.col("selection_name").alias("runner_name"), F.col("track").alias("track_name"),
        o.alias("odds"), odds.implied_prob(o).alias("implied_prob"),
        F.col("win_preplay_volume").alias("matched"),
        F.when(o.isNotNull(), F.row_number().over(by_odds)).alias("odds_rank"),
        F.coalesce(F.sum(odds.implied_prob(o)).over(market), F.lit(0.0)).alias("overround"),
        is_win_text(F.col("win_result")).cast("int").alias("_win"))
    any_win = base.select(F.max("_win")).scalar()
    target = F.when(F.coalesce(any_win, F.lit(0)) == 1, F.col("_win")).otherwise(
        F.coalesce((F.col("odds_rank") == 1).cast("int"), F.lit(0)))
    return base.withColumn("target_win", target).drop("_win")


def horse_cycle(df: DataFrame, horse: str, order: list[str], earlier: DataFrame | None = None) -> DataFrame:
    """Days since last run (999 first), spell flag and preparation counter.

    ``order`` starts with event_date and is unique per horse.  Running
    values come from bucketed prefix aggregates over (horse, week), so a
    horse with a very long history is spread over many tasks.  ``earlier`` may
    hold ``last_run`` and the number of ``spells`` per horse before all of these rows.
    """
    week = F.coalesce(F.floor(F.unix_date(F.col("event_date")) / 7), F.lit(-(2 ** 40))).cast("long")
    cols = df.columns
    staged = df.withColumn("_ord", F.struct(*order)).withColumn("_one", F.lit(1))
    p1 = ranking.prefix_sums(staged, [horse], "_ord", ["_one"], week, maxes=["event_date"])
    p1 = (p1.withColumns({"last_run": F.lit(None).cast("date"), "spells": F.lit(0)}) if earlier is None
          else p1.join(earlier.select(horse, "last_run", "spells"), horse, "left"))
    days = F.when((F.col("_one_below") == 0) & F.col("last_run").isNull(), F.lit(999)).otherwise(
        F.date_diff(F.col("event_date"), F.coalesce("event_date_before", "last_run")))
    flagged = (p1.withColumn("days_since_last_run", days.cast("int"))
               .withColumn("is_spell", F.coalesce((F.col("days_since_last_run") >= 90).cast("int"), F.lit(0)))
               .drop("_one_below", "event_date_before"))
    p2 = ranking.prefix_sums(flagged, [horse], "_ord", ["is_spell"], week)
    out = p2.select(*cols, "days_since_last_run", "is_spell",
                    (F.coalesce("spells", F.lit(0)) + F.col("is_spell_below") + F.col("is_spell") + 1).cast("int")
                    .alias("prep_run_number"))
    return out.select("*", *[(F.col("prep_run_number") == n).cast("int").alias(name)
                             for n, name in [(1, "is_first_up"), (2, "is_second_up"), (3, "is_third_up")]])


def favourite_features(df: DataFrame, market: str = "market_id") -> DataFrame:
    """Favourite flag, odds relative to the favourite and volume rank per market."""
    w = Window.partitionBy(market)
    fav = F.min("odds").over(w)
    vol = Window.partitionBy(market).orderBy(F.col("matched").desc_nulls_last())
    vrank = F.when(F.col("matched").isNotNull(), F.dense_rank().over(vol)).cast("int")
    return (df.withColumn("is_favourite", F.coalesce((F.col("odds") == fav).cast("int"), F.lit(0)))
            .withColumn("odds_vs_favourite", F.try_divide("odds", fav))
            .withColumn("volume_rank", vrank)
            .withColumn("is_high_volume", F.coalesce((F.col("volume_rank") <= 3).cast("int"), F.lit(0))))


PREP_COLUMNS = ["market_id", "selection_id", "event_date", "odds", "target_win",
                "days_since_last_run", "is_spell", "prep_run_number", "is_first_up",
                "is_second_up", "is_third_up", "is_favourite", "odds_vs_favourite",
                "volume_rank", "is_high_volume"]


def prep_market_features(market_history: DataFrame) -> DataFrame:
    """Market features plus preparation-cycle and favourite/volume features."""
    mf = market_features(market_history)
    return favourite_features(horse_cycle(mf, "selection_id", ["event_date", "market_id"]))


def race_no_from_time(market_history: DataFrame) -> DataFrame:
    """Fill missing race numbers by start-time order within each meeting."""
    rn = history.runners(market_history)
    race = history.latest_per_key(
        rn.select("win_market_id", (-F.col("selection_id")).alias("_neg_sel"), "race_no",
                  "market_start_time", "event_date", "track_name_norm"),
        ["win_market_id"], ["_neg_sel"],
        ["race_no", "market_start_time", "event_date", "track_name_norm"])
    meeting = Window.partitionBy("event_date", "track_name_norm").orderBy(
        F.col("market_start_time").asc_nulls_last(), "win_market_id")
    return race.select(
        "win_market_id", "event_date", "track_name_norm", "race_no",
        F.dense_rank().over(meeting).cast("int").alias("time_rank")).withColumn(
        "race_no_filled", F.coalesce(F.col("race_no"), F.col("time_rank")))


def race_relative(df: DataFrame, race: list[str], x: str) -> DataFrame:
    """Difference from the race mean, z-score, average-rank percentile and median."""
    w = Window.partitionBy(*race)
    v = F.col(x)
    n = F.count(v).over(w)
    mean = F.avg(v).over(w)
    sd = F.stddev_samp(v).over(w)
    # Average rank: values below + (ties + 1) / 2, over the count of values.
    ties = F.count(v).over(Window.partitionBy(*race, x))
    lower = F.rank().over(w.orderBy(v.asc_nulls_last())) - 1
    return df.select(
        "*", mean.alias("race_mean"),
        F.when(n == 0, F.lit(0.0)).otherwise(v - mean).alias("advantage"),
        F.when(v.isNotNull() & (n >= 2), (v - mean) / (sd + 1e-9)).alias("zscore"),
        F.when(v.isNotNull(), (lower + (ties + 1) / 2.0) / n).alias("pct_rank"),
        F.percentile(v, 0.5).over(w).alias("race_median"))


def race_relative_ratings(form_runners: DataFrame) -> DataFrame:
    """Each form runner's score placed within its race (doc_id, race_number)."""
    rows = form_runners.filter(F.col("race_number").isNotNull()).select(
        "doc_id", "race_number", "tab_no", "horse_name", "form_score")
    return race_relative(rows, ["doc_id", "race_number"], "form_score")

