"""Win probabilities straight from form guides, for the card before any market price exists.

The model learns from market results: a runner's price within its race, and its
horse's record before that day.  On the card the guide's own price takes the
place of the market's.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import odds, text
from paddock.operators import features, history, horse, models
from paddock.session import stage

RECORD = ["market_rating", "win_rate", "place_rate", "total_starts"]
FEATURES = ["price", "price_share", "relative_price", "field_size", *RECORD]
COLUMNS = ["meeting_ref", "event_date", "track", "state_code", "race_number", "tab_no", "horse_name", "win_odds",
           "model_prob", "implied_prob", "edge"]


def _within_race(rows: DataFrame, race: list[str]) -> DataFrame:
    """A price's share of its race's, its distance to the favourite's, and the number of runners."""
    field, chance = Window.partitionBy(*race), 1.0 / F.col("price")
    return rows.withColumns({"price_share": chance / F.sum(chance).over(field),
                             "relative_price": F.col("price") / F.min("price").over(field),
                             "field_size": F.count(F.lit(1)).over(field)})


def fit(market_history: DataFrame, start: str, num_trees: int = 60) -> PipelineModel:
    """A win model of the runners before ``start``, each with its record before its own day."""
    rows = history.runners(market_history).where(
        history.not_removed(F.col("win_result")) & (F.col("event_date") < F.lit(start).cast("date"))).select(
        *history.KEY, F.col("win_odds").alias("price"), odds.won_flag(F.col("win_result")).alias("won"))
    records = horse.point_in_time_horse_ratings(market_history).select(*history.KEY, *RECORD)
    data = _within_race(rows, ["win_market_id"]).join(records, history.KEY, "left")
    rows = stage(models.feature_rows(data.select("won", *FEATURES), FEATURES, "won"), "card-rows")
    return models.fit_pipeline(models.in_fair_tasks(rows), FEATURES, models.gbt(num_trees))


def score(model: PipelineModel, guides: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per form runner with a probability that sums to 1 in each race.

    Without a price in the guide, a runner's odds follow from its rank if the
    whole meeting has no price, else from the number of runners; the model then
    takes the price as unknown.  Runners without a race number make one race.
    """
    race = ["meeting_ref", "race_number"]
    price = F.when(F.col("ai_price") > 0, F.col("ai_price"))
    named = guides.withColumns({"price": price, "horse_name_norm": text.norm_name(F.col("horse_name"))})
    rows = models.feature_rows(_within_race(named, race).join(ratings.select("horse_name_norm", *RECORD),
                                                             "horse_name_norm", "left"), FEATURES)
    unpriced = F.count("price").over(Window.partitionBy("meeting_ref")) == 0
    win_odds = F.coalesce("price", F.when(unpriced, features.rank_to_odds(F.col("ai_rank"))),
                          F.col("field_size").cast("double"))
    chance = F.col("chance") / F.sum("chance").over(Window.partitionBy(*race))
    return (models.predict(model, rows, "chance")
            .withColumns({"event_date": F.col("meeting_date"), "win_odds": win_odds, "model_prob": chance})
            .withColumn("implied_prob", 1.0 / F.col("win_odds"))
            .withColumn("edge", F.col("model_prob") - F.col("implied_prob")).select(*COLUMNS))
