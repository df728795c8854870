"""Stored model scores: the latest score of each runner per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import odds
from paddock.operators.history import latest_per_key


def latest_scores(runner_scores: DataFrame, model_version: str | None = None) -> DataFrame:
    """Per (model_version, win_market_id, selection_id): the latest score.

    Latest means greatest ``scored_at``, ties to the largest ``score_id``;
    NaN probabilities are read as NULL.  Filtering on one version first keeps
    the result partitioned on the runner key alone, ready to join runners
    without another exchange.
    """
    df = runner_scores
    if model_version is not None:
        df = df.filter(F.col("model_version") == model_version)
        key = ["win_market_id", "selection_id"]
        out = latest_per_key(df, key, ["scored_at", "score_id"], ["model_prob"])
        out = out.withColumn("model_version", F.lit(model_version))
    else:
        key = ["model_version", "win_market_id", "selection_id"]
        out = latest_per_key(df, key, ["scored_at", "score_id"], ["model_prob"])
    return out.withColumn("p", odds.nan_to_null(F.col("model_prob"))).drop("model_prob")
