"""The per-runner feature table for model training and scoring, and live-day runners.

engineer_features joins four families of features onto the current runners:

* market   - odds, matched volume, favourite and volume rank within the race
* cycle    - days since the last run, spell flag, preparation counter
* priors   - static horse rating, win/place rates and experience flags
* form     - form-guide ratings (linked on date, track and horse) and
             race-relative versions of them

Race windows share the race partitioning and horse windows the selection
partitioning.  Missing continuous features finally take their column's
exact global median (computed once, before filling) and missing flags 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import keys, odds, text
from paddock.operators import enrich, history, horse, market, quality
from paddock.operators.history import latest_per_key
from paddock.session import ensure_checkpoint_dir

MARKET_FEATURES = ["win_odds", "total_matched", "is_favourite", "odds_vs_favourite",
                   "volume_rank", "is_high_volume"]
CYCLE_FEATURES = ["days_since_last_run", "is_spell", "prep_run_number", "is_first_up",
                  "is_second_up", "is_third_up"]
PRIOR_FEATURES = ["horse_rating", "win_rate", "place_rate", "total_starts", "rating_advantage",
                  "is_experienced", "is_novice", "is_strong_form", "is_consistent"]
FORM_FEATURES = ["form_score", "neural_rating", "time_rating", "early_time_rating",
                 "late_sectional_rating", "weight_class_rating", "ai_rank", "ai_score", "ai_price"]
FORM_DERIVED = ["form_score_advantage", "class_rating_advantage", "combined_rating_advantage",
                "speed_rating_norm", "pace_ratio", "is_front_runner", "is_closer",
                "neural_rating_pct", "ai_value", "is_ai_favourite", "ai_confident_favourite",
                "ratings_agree_top3", "value_with_rating", "second_up_rated"]
ALL_FEATURES = [*MARKET_FEATURES, *CYCLE_FEATURES, *PRIOR_FEATURES, *FORM_FEATURES,
                *FORM_DERIVED, "value_edge"]
FLAG_FEATURES = [c for c in ALL_FEATURES if c.startswith("is_")] + [
    "ai_confident_favourite", "ratings_agree_top3", "value_with_rating", "second_up_rated"]
CONTINUOUS_FEATURES = [c for c in ALL_FEATURES if c not in FLAG_FEATURES]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond.cast("int"), F.lit(0))


def linked_form(form_runners: DataFrame, runners: DataFrame) -> DataFrame:
    """Form fields per market runner, from the latest fetched matching form row."""
    f = form_runners.select(
        F.col("meeting_date").alias("event_date"),
        text.norm_name(F.col("track")).alias("track_name_norm"),
        text.norm_name(F.col("horse_name")).alias("horse_name_norm"),
        "fetched_at", "doc_id", *FORM_FEATURES)
    j = runners.select("win_market_id", "selection_id", "event_date", "track_name_norm",
                       "horse_name_norm").join(
        f, ["event_date", "track_name_norm", "horse_name_norm"], "inner")
    return latest_per_key(j, ["win_market_id", "selection_id"], ["fetched_at", "doc_id"], FORM_FEATURES)


def engineer_features(market_history: DataFrame, form_runners: DataFrame, value_tips: DataFrame,
                      rank_tips: DataFrame, impute: bool = True) -> DataFrame:
    rn = history.runners(market_history, ["win_preplay_volume"])
    base = rn.select("race_id", "win_market_id", "selection_id", "event_date", "track_name_norm",
                     "horse_name_norm", "win_result", F.col("win_odds").alias("odds"),
                     F.col("win_preplay_volume").alias("matched"))
    # Market and cycle features share the helpers of the market-only table.
    fav = market.favourite_features(base, "race_id")
    cyc = market.horse_cycle(fav, "selection_id", ["event_date", "win_market_id"])
    ratings = horse.horse_ratings(horse.horse_stats(horse.settled_rows(market_history)))
    tips = enrich.enriched_runners(market_history, value_tips, rank_tips).select(
        "win_market_id", "selection_id", "value_pct", "model_rank")
    form = linked_form(form_runners, rn)
    j = (cyc.join(ratings, "horse_name_norm", "left")
         .join(tips, ["win_market_id", "selection_id"], "left")
         .join(form, ["win_market_id", "selection_id"], "left"))
    race = Window.partitionBy("race_id")
    rating = F.coalesce(F.col("market_rating"), F.lit(enrich.TRAINING_DEFAULTS["market_rating"]))
    starts = F.coalesce(F.col("total_starts"), F.lit(enrich.TRAINING_DEFAULTS["total_starts"]).cast("bigint"))
    win_rate = F.coalesce(F.col("win_rate"), F.lit(enrich.TRAINING_DEFAULTS["win_rate"]))
    place_rate = F.coalesce(F.col("place_rate"), F.lit(enrich.TRAINING_DEFAULTS["place_rate"]))

    def advantage(c: str) -> Column:
        return F.when(F.count(c).over(race) == 0, F.lit(0.0)).otherwise(F.col(c) - F.avg(c).over(race))

    sd = F.stddev_samp("time_rating").over(race)
    speed_norm = F.when(F.count("time_rating").over(race) == 0, F.lit(0.0)).otherwise(
        (F.col("time_rating") - F.avg("time_rating").over(race)) / (sd + odds.EPS))
    pace = F.try_divide(F.col("early_time_rating"), F.col("late_sectional_rating") + odds.EPS)
    n_neural = F.count("neural_rating").over(race)
    lower = F.rank().over(race.orderBy(F.col("neural_rating").asc_nulls_last())) - 1
    ties = F.count("neural_rating").over(Window.partitionBy("race_id", "neural_rating"))
    neural_pct = F.when(F.col("neural_rating").isNotNull(), (lower + (ties + 1) / 2.0) / n_neural)
    ai_value = F.try_divide(F.col("ai_price"), F.col("odds") + odds.EPS)
    staged = j.select(
        "race_id", "win_market_id", "selection_id", "event_date", "win_result",
        F.col("odds").alias("win_odds"), F.col("matched").alias("total_matched"),
        "is_favourite", "odds_vs_favourite", "volume_rank", "is_high_volume",
        *CYCLE_FEATURES, rating.alias("horse_rating"), win_rate.alias("win_rate"),
        place_rate.alias("place_rate"), starts.alias("total_starts"),
        (rating - F.avg(rating).over(race)).alias("rating_advantage"),
        _flag(starts >= 10).alias("is_experienced"), _flag(starts <= 3).alias("is_novice"),
        _flag(win_rate > 0.20).alias("is_strong_form"), _flag(place_rate > 0.50).alias("is_consistent"),
        *FORM_FEATURES,
        advantage("form_score").alias("form_score_advantage"),
        advantage("weight_class_rating").alias("class_rating_advantage"),
        advantage("form_score").alias("combined_rating_advantage"),
        speed_norm.alias("speed_rating_norm"), pace.alias("pace_ratio"),
        _flag(pace > 1.15).alias("is_front_runner"), _flag(pace < 0.85).alias("is_closer"),
        neural_pct.alias("neural_rating_pct"), ai_value.alias("ai_value"),
        _flag(F.col("ai_rank") == 1).alias("is_ai_favourite"),
        _flag((F.col("ai_rank") == 1) & (F.col("ai_score") > F.percentile("ai_score", 0.5).over(race)))
        .alias("ai_confident_favourite"),
        "value_pct", "model_rank")
    out = staged.select(
        "*",
        _flag((F.col("ai_rank") <= 3) & (F.col("neural_rating_pct") >= 0.7)
              & (F.col("speed_rating_norm") > 0.5)).alias("ratings_agree_top3"),
        _flag((F.col("ai_value") > 1.2) & (F.col("ai_rank") <= 3)).alias("value_with_rating"),
        _flag((F.col("is_second_up") == 1) & (F.col("form_score_advantage") > 5)).alias("second_up_rated"),
        (F.lit(0.0) - odds.implied_prob_eps(F.col("win_odds"))).alias("value_edge"))
    out = out.select("race_id", "win_market_id", "selection_id", "event_date", "win_result",
                     *ALL_FEATURES, "value_pct", "model_rank")
    if not impute:
        return out
    # Imputation reads the table twice (medians, then fill): materialise it
    # once in the shared checkpoint folder instead of recomputing every join.
    ensure_checkpoint_dir(out.sparkSession)
    return impute_features(out.checkpoint())


def impute_features(df: DataFrame) -> DataFrame:
    """Continuous NULLs take their column's exact global median; flag NULLs take 0."""
    cols = []
    for c in df.columns:
        if c in CONTINUOUS_FEATURES:
            cols.append(F.coalesce(F.col(c).cast("double"), F.try_element_at("_medians", F.lit(c))).alias(c))
        elif c in FLAG_FEATURES:
            cols.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        else:
            cols.append(F.col(c))
    return quality.with_medians(df, CONTINUOUS_FEATURES).select(*cols)


# ---- live day --------------------------------------------------------------

LIVE_PREFIX = "pfm_"
DEFAULT_LIVE_ODDS = 8.0


def rank_to_odds(rank: Column) -> Column:
    """A price implied by a form rank: 2 + 1.5 * rank."""
    return F.lit(2.0) + F.lit(1.5) * rank


def normalise_live_day(form_runners: DataFrame, day: Column) -> DataFrame:
    """One day of form rows in the runner schema.

    The latest fetch of each meeting wins (later fetches drop scratched
    runners).  Missing tracks fall back to the meeting reference, missing
    race numbers to start-time order within the meeting; race and runner ids
    are hashes of stable content; the price is the form price, else a price
    implied by the form rank, else the field size, else 8.0.
    """
    rows = form_runners.filter(F.col("meeting_date") == day).withColumn(
        "track", F.coalesce(F.col("track"), F.col("meeting_ref"))).withColumn(
        "track_name_norm", text.norm_name(F.col("track")))
    latest = rows.groupBy("meeting_date", "track_name_norm").agg(
        F.max(F.struct("fetched_at", "doc_id")).alias("_d"))
    rows = rows.join(latest.select("meeting_date", "track_name_norm", F.col("_d.doc_id").alias("doc_id")),
                     ["meeting_date", "track_name_norm", "doc_id"], "left_semi")
    meeting = Window.partitionBy("doc_id").orderBy(F.col("race_time").asc_nulls_last(),
                                                   F.col("race_number").asc_nulls_last())
    race_no = F.coalesce(F.col("race_number"), F.dense_rank().over(meeting))
    rows = rows.withColumn("race_no", race_no.cast("int"))
    meeting_id = keys.meeting_key(F.col("track_name_norm"), F.col("meeting_date"), LIVE_PREFIX)
    market_id = F.substring(F.sha1(F.concat_ws("|", meeting_id, F.col("race_no").cast("string"))), 1, 12)
    sel = F.substring(F.sha1(F.coalesce(text.norm_name(F.col("horse_name")),
                                        F.concat(F.lit("pos"), F.col("runner_pos").cast("string")))), 1, 16)
    field = F.count(F.lit(1)).over(Window.partitionBy("doc_id", "race_no"))
    price = F.coalesce(odds.zero_to_null(F.col("ai_price")), rank_to_odds(F.col("ai_rank")),
                       field.cast("double"), F.lit(DEFAULT_LIVE_ODDS))
    source = (F.when(odds.zero_to_null(F.col("ai_price")).isNotNull(), "form_price")
              .when(F.col("ai_rank").isNotNull(), "form_rank").otherwise("field_size"))
    race_id = keys.race_key(market_id, LIVE_PREFIX)
    return rows.select(
        F.col("meeting_date").alias("event_date"), meeting_id.alias("meeting_id"),
        race_id.alias("race_id"), keys.runner_key(race_id, sel).alias("runner_id"),
        market_id.alias("win_market_id"), sel.alias("selection_id"), "track", "track_name_norm",
        "race_no", F.col("horse_name").alias("selection_name"),
        text.norm_name(F.col("horse_name")).alias("horse_name_norm"),
        F.col("tab_no").alias("tab_number"), "distance", price.alias("win_odds"),
        source.alias("odds_source"), *FORM_FEATURES, "doc_id")
