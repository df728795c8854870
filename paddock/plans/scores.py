"""Jobs over stored model scores: serving views and model evaluation.

Day-level views take a date; when none is given they serve the most recent
day that has scored runners, found by a scalar subquery over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text
from paddock.operators import evaluate, serving
from paddock.plans.backtest import DEFAULT_MODEL_VERSION
from paddock.sources.landed import MONTH, current_history, landed_months
from paddock.sources.tables import read_table

SECOND_MODEL_VERSION = "wm-2025.01"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (current_history(spark, data_dir),
            read_table(spark, data_dir, "runner_scores"))


def model_free_score(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Race-normalised stored probabilities with implied probability and edge."""
    mh, rs = _tables(spark, data_dir)
    return serving.model_free_score(mh, rs, model_version, start, end)


def latest_scored_day(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> str | None:
    """The most recent event date with a scored runner; months are read from the latest on until one has any."""
    runners, scores = _tables(spark, data_dir)
    for month in landed_months(spark, data_dir):
        scored = serving.model_free_score(runners.where(F.col(MONTH) == month), scores, model_version)
        if (day := scored.where("model_prob is not null").agg(F.max("event_date")).first()[0]) is not None:
            return day.isoformat()
    return None


def day_races(spark: SparkSession, data_dir: str, day: str | None = None,
              model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """All scored runners of one racing day, by default of the latest that has any; reads that day's month only."""
    day = day or latest_scored_day(spark, data_dir, model_version)
    scored = model_free_score(spark, data_dir, model_version, day, day)
    return scored if day is not None else scored.where("false")


def day_summary(spark: SparkSession, data_dir: str, start: str | None = None,
                end: str | None = None, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return serving.day_summary(model_free_score(spark, data_dir, model_version, start, end))


def top_picks(spark: SparkSession, data_dir: str, day: str | None = None,
              model_version: str = DEFAULT_MODEL_VERSION, k: int = 10) -> DataFrame:
    return serving.top_picks(day_races(spark, data_dir, day, model_version), k)


def card_top3(spark: SparkSession, data_dir: str, day: str | None = None,
              model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return serving.card_top3(day_races(spark, data_dir, day, model_version))


def selections(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
               model_version: str = DEFAULT_MODEL_VERSION, margin: float = 1.05,
               top: int | None = None, limit: int = 5000) -> DataFrame:
    """Value selections over a date range, best per race, capped at ``limit``."""
    scored = model_free_score(spark, data_dir, model_version, start, end)
    return serving.selections(scored, margin, top, limit)


def selections_limited(spark: SparkSession, data_dir: str, start: str | None = None,
                       end: str | None = None, model_version: str = DEFAULT_MODEL_VERSION,
                       margin: float = 1.05, top: int | None = None, limit: int = 5000) -> DataFrame:
    """Whether more selections qualified than the limit returned."""
    scored = model_free_score(spark, data_dir, model_version, start, end)
    return serving.selections_limited(scored, margin, top, limit)


def selection_filters(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None, model_version: str = DEFAULT_MODEL_VERSION,
                      margin: float = 1.05, top: int | None = None) -> DataFrame:
    """Sorted choices for filtering the value selections by track, race number and month."""
    return serving.selection_filters(model_free_score(spark, data_dir, model_version, start, end), margin, top)


def race_groups(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return serving.race_groups(selections(spark, data_dir, **params))


def dashboard_counts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return serving.dashboard_counts(selections(spark, data_dir, **params))


def top_n_per_race(spark: SparkSession, data_dir: str, n: int = 2,
                   model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return serving.top_n_per_race(model_free_score(spark, data_dir, model_version), n)


def edge_variants(spark: SparkSession, data_dir: str, margin: float = 1.05,
                  model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    mh, rs = _tables(spark, data_dir)
    return serving.edge_variants(mh, rs, model_version, margin)


def _versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    mh, rs = _tables(spark, data_dir)
    return evaluate.versioned_runners(mh, rs)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.score_quality(_versioned(spark, data_dir))


def value_betting(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.value_betting(_versioned(spark, data_dir))


def margin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.margin_metrics(_versioned(spark, data_dir))


def monthly_betting(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.monthly_betting(_versioned(spark, data_dir))


def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.month_extremes(monthly_betting(spark, data_dir))


def compare_months(spark: SparkSession, data_dir: str, a: str = DEFAULT_MODEL_VERSION,
                   b: str = SECOND_MODEL_VERSION) -> DataFrame:
    return evaluate.compare_months(monthly_betting(spark, data_dir), a, b)


def selections_track_context(spark: SparkSession, data_dir: str,
                             model_version: str = DEFAULT_MODEL_VERSION, **params) -> DataFrame:
    """Value selections annotated with the back-test's insight for their track."""
    from paddock.plans import backtest as pb
    sel = selections(spark, data_dir, model_version=model_version, **params)
    ins = pb.track_insights(spark, data_dir, model_version).select(
        F.col("track").alias("_t"), F.col("bets").alias("track_bets"),
        F.col("pot_pct").alias("track_pot_pct"), F.col("hit_rate").alias("track_hit_rate"))
    j = sel.withColumn("_t", text.norm_name(F.col("track"))).join(ins, "_t", "left")
    return j.select("position", "event_date", "track", "win_market_id", "selection_id",
                    "model_prob", "edge_margin", "track_bets", "track_pot_pct", "track_hit_rate")
