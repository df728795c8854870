"""Per-horse statistics, composite ratings and run-history windows.

Global constants (the largest market score, the rating range, the median
rating) are scalar subqueries: Spark runs the 1-row aggregate once and
inlines the value, without joining or collecting anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import odds
from paddock.operators import history, ranking
from paddock.session import ensure_checkpoint_dir

DEFAULT_SPLIT_DATE = "2025-01-01"

# Defaults for runners without a rating (rating itself takes the median).
UNRATED_DEFAULTS = {"win_rate": 0.10, "place_rate": 0.30, "total_starts": 5}


def settled_rows(market_history: DataFrame) -> DataFrame:
    """Current rows usable for horse statistics.

    odds = starting price; rows need a normalised name and odds > 1.  won is
    1 only for WINNER; placed is won or odds below 5.
    """
    rn = history.runners(market_history, ["win_bsp_volume"])
    o = F.col("win_bsp")
    won = odds.won_flag(F.col("win_result"))
    return (rn.filter(F.col("horse_name_norm").isNotNull() & o.isNotNull() & (o > 1.0))
            .select("win_market_id", "selection_id", "event_date", "horse_name_norm",
                    o.alias("odds"), won.alias("won"),
                    ((won == 1) | (o < 5.0)).cast("int").alias("placed"),
                    "win_bsp_volume"))


def horse_stats(settled: DataFrame, min_starts: int = 3) -> DataFrame:
    """Career statistics per normalised horse name with at least ``min_starts`` rows."""
    return (settled.groupBy("horse_name_norm").agg(
        F.sum("won").cast("bigint").alias("total_wins"),
        F.avg("won").alias("win_rate"),
        F.count(F.lit(1)).alias("total_starts"),
        F.avg("placed").alias("place_rate"),
        F.avg("odds").alias("avg_odds"),
        F.avg("win_bsp_volume").alias("avg_volume"))
        .filter(F.col("total_starts") >= min_starts))


def raw_score(big_m: Column) -> Column:
    """The unscaled rating of a row of ``horse_stats``, given the largest market score of all horses."""
    m = F.lit(1.0) / F.col("avg_odds")
    return (0.35 * (100.0 * F.col("win_rate"))
            + 0.30 * (100.0 * m / big_m)
            + 0.20 * (100.0 * F.col("place_rate"))
            + 0.10 * (5.0 * F.log1p(F.col("total_starts").cast("double")))
            + 0.05 * (3.0 * F.log1p(F.col("avg_volume"))))


def scaled_rating(raw: Column, lo: Column, hi: Column) -> Column:
    """A raw score on the scale from 20 (``lo``) to 100 (``hi``), to one decimal."""
    scaled = F.when(hi == lo, F.lit(20.0)).otherwise(F.lit(20.0) + F.lit(80.0) * (raw - lo) / (hi - lo))
    return F.when(raw.isNull(), None).otherwise(F.bround(scaled, 1))


def horse_ratings(stats: DataFrame) -> DataFrame:
    """Composite 20-100 rating.

    raw = .35 win% + .30 market score + .20 place% + .10 experience + .05 liquidity,
    where the market score is 1/avg_odds scaled by its largest value, then
    min-max scaled to 20..100 and rounded half-to-even to one decimal.
    """
    big_m = stats.select(F.max(F.lit(1.0) / F.col("avg_odds"))).scalar()
    with_raw = stats.withColumn("_raw", raw_score(big_m))
    lo = with_raw.select(F.min("_raw")).scalar()
    hi = with_raw.select(F.max("_raw")).scalar()
    return with_raw.select("horse_name_norm", scaled_rating(F.col("_raw"), lo, hi).alias("market_rating"), "win_rate",
                           "place_rate", "total_wins", "total_starts", "avg_odds")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """n, min, quartiles and max of the non-NULL ratings (exact, interpolated).

    Ratings are rounded to 0.1 within 20..100, so the exact-percentile state
    holds at most 801 distinct values whatever the table size.
    """
    r = F.col("market_rating")
    q = F.percentile(r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (ratings.filter(r.isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), F.min(r).alias("min"), q.alias("_q"),
                 F.max(r).alias("max"))
            .select("n", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75"), "max"))


def best_worst_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k best and the k worst rated horses, each side ranked from its extreme; ties go by name."""
    rated, r = ratings.filter(F.col("market_rating").isNotNull()), F.col("market_rating")

    def side(label: str, first: Column) -> DataFrame:
        top = rated.orderBy(first, "horse_name_norm").limit(k)
        place = F.row_number().over(Window.orderBy(first, "horse_name_norm"))  # over k rows
        return top.select(F.lit(label).alias("side"), place.alias("position"), "horse_name_norm", "market_rating",
                          "win_rate", "total_starts")
    return side("best", r.desc()).unionByName(side("worst", r.asc()))


def point_in_time_rating(settled: DataFrame) -> DataFrame:
    """Horse statistics per runner from strictly earlier race days only.

    Rows are first summed per (horse, day) - at most one row per horse and
    day reaches the per-horse window, however many runs share a name - then
    the running totals of earlier days are joined back to each runner.
    """
    daily = settled.groupBy("horse_name_norm", "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("won").alias("w"),
        F.sum("placed").alias("pl"), F.sum("odds").alias("o"))
    w = (Window.partitionBy("horse_name_norm").orderBy("event_date")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = daily.select(
        "horse_name_norm", "event_date",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("prior_starts"),
        F.coalesce(F.sum("w").over(w), F.lit(0)).cast("bigint").alias("prior_wins"),
        F.sum("pl").over(w).alias("_pl"), F.sum("o").over(w).alias("_o"))
    starts = F.col("prior_starts")
    return (settled.filter(F.col("event_date").isNotNull())
            .join(prior, ["horse_name_norm", "event_date"], "left")
            .select("win_market_id", "selection_id", "event_date", "horse_name_norm",
                    F.coalesce(starts, F.lit(0).cast("bigint")).alias("prior_starts"),
                    F.coalesce("prior_wins", F.lit(0).cast("bigint")).alias("prior_wins"),
                    F.when(starts > 0, F.col("prior_wins") / starts).alias("prior_win_rate"),
                    F.when(starts > 0, F.col("_pl") / starts).alias("prior_place_rate"),
                    F.when(starts > 0, F.col("_o") / starts).alias("prior_avg_odds"))
            .unionByName(_undated_prior(settled)))


def _undated_prior(settled: DataFrame) -> DataFrame:
    """Rows without a date have no earlier days."""
    return settled.filter(F.col("event_date").isNull()).select(
        "win_market_id", "selection_id", "event_date", "horse_name_norm",
        F.lit(0).cast("bigint").alias("prior_starts"), F.lit(0).cast("bigint").alias("prior_wins"),
        F.lit(None).cast("double").alias("prior_win_rate"),
        F.lit(None).cast("double").alias("prior_place_rate"),
        F.lit(None).cast("double").alias("prior_avg_odds"))


CAREER_SUMS = ["n", "w", "pl", "o", "v", "vn"]


def result_rows(market_history: DataFrame) -> DataFrame:
    """Current runners with the figures that careers are summed from."""
    return history.runners(market_history, ["win_bsp_volume"]).select(
        "win_market_id", "selection_id", "event_date", "horse_name_norm", F.col("win_bsp").alias("odds"),
        odds.won_flag(F.col("win_result")).alias("won"), "win_bsp_volume")


def career_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    """Valid starts, wins, places, odds and volumes of dated runners with a name, summed up."""
    odds_ = F.col("odds")
    valid = F.coalesce(odds_ > 1.0, F.lit(False))
    placed = ((F.col("won") == 1) | (odds_ < 5.0)).cast("int")
    return rows.where("horse_name_norm is not null and event_date is not null").groupBy(*by).agg(
        F.count_if(valid).alias("n"), F.sum(F.when(valid, F.col("won"))).alias("w"),
        F.sum(F.when(valid, placed)).alias("pl"), F.sum(F.when(valid, odds_)).alias("o"),
        F.sum(F.when(valid, F.col("win_bsp_volume"))).alias("v"),
        F.count(F.when(valid, F.col("win_bsp_volume"))).alias("vn"))


def career_stats(sums: DataFrame, min_starts: int = 3, keep: list[str] = ()) -> DataFrame:
    """Each horse's statistics, as of ``horse_stats``, from its career sums."""
    return sums.where(F.col("n") >= min_starts).select(
        "horse_name_norm", *keep, F.col("w").alias("total_wins"), (F.col("w") / F.col("n")).alias("win_rate"),
        (F.col("pl") / F.col("n")).alias("place_rate"), F.col("n").alias("total_starts"),
        (F.col("o") / F.col("n")).alias("avg_odds"), F.try_divide("v", "vn").alias("avg_volume"))


def _careers(rows: DataFrame, min_starts: int) -> DataFrame:
    """Each horse's statistics after each of its race days, with the day it next races (``until``).

    Rows are summed per horse and day first, so that the window over a horse
    holds one row per day.
    """
    horse = Window.partitionBy("horse_name_norm").orderBy("event_date")
    so_far = horse.rowsBetween(Window.unboundedPreceding, 0)
    total = career_sums(rows, ["horse_name_norm", "event_date"]).select(
        "horse_name_norm", F.col("event_date").alias("since"), F.lead("event_date").over(horse).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in CAREER_SUMS])
    return career_stats(total, min_starts, ["since", "until"])


def point_in_time_horse_ratings(market_history: DataFrame, min_starts: int = 3) -> DataFrame:
    """The rating that ``horse_ratings`` would give each runner from the races before its day.

    A rating is relative to all horses rated by that day.  A horse's figures
    stay in force until it has raced again, so every career row is counted
    on the racing days it covers; those are summed up per day within each task,
    and one row per day and task is shuffled.
    """
    ensure_checkpoint_dir(market_history.sparkSession)
    rows = result_rows(market_history).checkpoint()
    careers = _careers(rows, min_starts).checkpoint()
    # One row per racing day: bounded by the calendar, whatever the number of runners.
    days = rows.where("event_date is not null").select("event_date").distinct().select(
        "event_date", F.row_number().over(Window.orderBy("event_date")).alias("day_no"))
    last = days.select(F.max("day_no")).scalar()
    start = F.broadcast(days.select(F.col("event_date").alias("since"), F.col("day_no").alias("first_no")))
    end = F.broadcast(days.select(F.col("event_date").alias("until"), F.col("day_no").alias("last_no")))
    in_force = (careers.join(start, "since").join(end, "until", "left")
                .withColumn("last_no", F.coalesce("last_no", last)).where("first_no < last_no")
                .withColumn("day_no", F.explode(F.sequence(F.col("first_no") + 1, F.col("last_no")))))
    largest = in_force.groupBy("day_no").agg(F.max(F.lit(1.0) / F.col("avg_odds")).alias("big_m"))
    raw = raw_score(F.col("big_m"))
    scale = (in_force.join(F.broadcast(largest), "day_no").groupBy("day_no", "big_m")
             .agg(F.min(raw).alias("lo"), F.max(raw).alias("hi")).join(days, "day_no"))
    figures = ["win_rate", "place_rate", "total_starts", "avg_odds"]
    ratings = careers.join(F.broadcast(scale), F.col("until") == F.col("event_date")).select(
        "horse_name_norm", "event_date", scaled_rating(raw, F.col("lo"), F.col("hi")).alias("market_rating"), *figures)
    runners = rows.select("win_market_id", "selection_id", "event_date", "horse_name_norm")
    named = runners.where("horse_name_norm is not null").join(ratings, ["horse_name_norm", "event_date"], "left")
    # Runners without a name match nothing and would all meet in one partition of the join.
    return named.select(*runners.columns, "market_rating", *figures).unionByName(
        runners.where("horse_name_norm is null"), allowMissingColumns=True)


def rating_flags(starts: Column, win_rate: Column, place_rate: Column) -> list[Column]:
    return [(starts >= 10).cast("int").alias("is_experienced"),
            (starts <= 3).cast("int").alias("is_novice"),
            (win_rate > 0.20).cast("int").alias("is_strong_form"),
            (place_rate > 0.50).cast("int").alias("is_consistent")]


def ratings_before(market_history: DataFrame, split_date: str) -> DataFrame:
    """Static ratings computed only from current rows dated before ``split_date``."""
    settled = settled_rows(market_history).filter(F.col("event_date") < F.lit(split_date).cast("date"))
    return horse_ratings(horse_stats(settled))


def apply_ratings(market_history: DataFrame, split_date: str = DEFAULT_SPLIT_DATE) -> DataFrame:
    """Attach prior ratings to runners on or after ``split_date``.

    Unrated runners take the median rating and fixed defaults; the rating
    advantage is the filled rating minus the race mean of filled ratings.
    """
    ratings = ratings_before(market_history, split_date)
    median = ratings.select(F.percentile("market_rating", 0.5)).scalar()
    later = (history.runners(market_history)
             .filter(F.col("event_date") >= F.lit(split_date).cast("date"))
             .select("win_market_id", "selection_id", "horse_name_norm"))
    r = ratings.select("horse_name_norm", F.col("market_rating").alias("_rating"),
                       F.col("win_rate").alias("_wr"), F.col("place_rate").alias("_pr"),
                       F.col("total_starts").alias("_ts"), F.lit(1).alias("_hit"))
    j = later.join(r, "horse_name_norm", "left")
    rating = F.coalesce(F.col("_rating"), median)
    wr = F.coalesce(F.col("_wr"), F.lit(UNRATED_DEFAULTS["win_rate"]))
    pr = F.coalesce(F.col("_pr"), F.lit(UNRATED_DEFAULTS["place_rate"]))
    ts = F.coalesce(F.col("_ts"), F.lit(UNRATED_DEFAULTS["total_starts"]).cast("bigint"))
    race = Window.partitionBy("win_market_id")
    out = j.select("win_market_id", "selection_id", "horse_name_norm",
                   F.coalesce(F.col("_hit"), F.lit(0)).alias("rated"),
                   rating.alias("market_rating"), wr.alias("win_rate"), pr.alias("place_rate"),
                   ts.alias("total_starts"))
    return out.select("*", (F.col("market_rating") - F.avg("market_rating").over(race)).alias("rating_advantage"),
                      *rating_flags(F.col("total_starts"), F.col("win_rate"), F.col("place_rate")))


def rating_join_rate(applied: DataFrame) -> DataFrame:
    """Matched runners over all runners."""
    return applied.agg(F.count(F.lit(1)).alias("runners"), F.sum("rated").alias("matched"),
                       F.avg("rated").alias("join_rate"))


def intersect_rated_horses(market_history: DataFrame, split_date: str = DEFAULT_SPLIT_DATE) -> DataFrame:
    """How many later runners' horses already hold a rating."""
    rated = ratings_before(market_history, split_date).select("horse_name_norm").distinct()
    current = (history.runners(market_history)
               .filter((F.col("event_date") >= F.lit(split_date).cast("date"))
                       & F.col("horse_name_norm").isNotNull())
               .select("horse_name_norm").distinct())
    common = rated.intersect(current)
    spark = market_history.sparkSession
    n_rated = rated.select(F.count(F.lit(1))).scalar()
    n_current = current.select(F.count(F.lit(1))).scalar()
    n_common = common.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n_rated.alias("n_rated"), n_current.alias("n_current"), n_common.alias("n_common"),
        F.try_divide(n_common.cast("double"), n_current).alias("expected_join_rate"))


def _run_rows(market_history: DataFrame) -> DataFrame:
    """A horse's runs (removed runners excluded) in (event_date, market) order.

    ``_ord`` is the run order and ``_week`` a non-decreasing week bucket of
    it, so running totals split a horse's history into (horse, week) pieces:
    a horse with a huge history never lands in one task.
    """
    rn = history.runners(market_history).filter(history.not_removed(F.col("win_result")))
    week = F.coalesce(F.floor(F.unix_date(F.col("event_date")) / 7), F.lit(-(2 ** 40))).cast("long")
    return rn.select("win_market_id", "selection_id", "event_date",
                     odds.won_flag(F.col("win_result")).alias("won"),
                     F.struct("event_date", "win_market_id").alias("_ord"),
                     F.lit(1).alias("_one"), week.alias("_week"))


def spell_features(market_history: DataFrame) -> DataFrame:
    """Gap since the last run, spell index and run number within the preparation.

    A horse's first run counts as a 90+ day spell (gap 999), so its spell
    index starts at 2; run_in_prep restarts at 1 after every spell.  Computed
    with two bucketed running-aggregate passes (see ``ranking.prefix_sums``):
    earlier runs and the latest earlier date, then earlier spells and the
    position where the current spell started.
    """
    runs = _run_rows(market_history)
    week = F.col("_week")
    p1 = ranking.prefix_sums(runs, ["selection_id"], "_ord", ["_one"], week, maxes=["event_date"])
    days = F.when(F.col("_one_below") == 0, F.lit(999)).otherwise(
        F.date_diff(F.col("event_date"), F.col("event_date_before")))
    staged = (p1.withColumn("days_since_last_run", days.cast("int"))
              .withColumn("is_spell", F.coalesce((F.col("days_since_last_run") >= 90).cast("int"), F.lit(0)))
              .withColumn("_start", F.when(F.col("is_spell") == 1, F.col("_one_below"))))
    p2 = ranking.prefix_sums(staged.drop("_bucket"), ["selection_id"], "_ord", ["is_spell"], week,
                             maxes=["_start"])
    start = F.greatest(F.col("_start_before"), F.col("_start"))
    return p2.select("win_market_id", "selection_id", "event_date", "days_since_last_run", "is_spell",
                     (F.col("is_spell_below") + F.col("is_spell") + 1).cast("int").alias("spell_index"),
                     (F.col("_one_below") - start + 1).cast("int").alias("run_in_prep"))


def career_to_date(market_history: DataFrame) -> DataFrame:
    """Run number, wins before this run and win rate before this run, per horse.

    Running totals come from bucketed prefix sums over (horse, week), so the
    work for one horse spreads over its weeks.
    """
    runs = _run_rows(market_history)
    p = ranking.prefix_sums(runs, ["selection_id"], "_ord", ["_one", "won"], F.col("_week"))
    run = (F.col("_one_below") + 1).cast("int")
    return p.select("win_market_id", "selection_id", "event_date", run.alias("run_number"),
                    F.col("won_below").cast("bigint").alias("prior_wins"),
                    F.when(run > 1, F.col("won_below") / (run - 1)).alias("prior_win_rate"))
