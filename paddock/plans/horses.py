"""Jobs over horses: statistics, ratings, run history and market features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import current, horse, market
from paddock.sources.landed import current_history


def _mh(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_history(spark, data_dir)


def horse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return horse.horse_stats(horse.settled_rows(_mh(spark, data_dir)))


def horse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return horse.horse_ratings(horse_stats(spark, data_dir))


def write_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the ratings table with its distribution and best and worst horses."""
    ratings = horse_ratings(spark, data_dir)
    paths = {k: f"{out_dir}/{k}" for k in ("ratings", "distribution", "best_worst")}
    ratings.write.mode("overwrite").parquet(paths["ratings"])
    stored = spark.read.parquet(paths["ratings"])
    horse.rating_distribution(stored).write.mode("overwrite").parquet(paths["distribution"])
    horse.best_worst_ratings(stored).write.mode("overwrite").parquet(paths["best_worst"])
    return paths


def best_worst_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The best and the worst rated horses, to check the rating table at a glance."""
    return horse.best_worst_ratings(horse_ratings(spark, data_dir), k)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return horse.rating_distribution(horse_ratings(spark, data_dir))


def point_in_time_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return horse.point_in_time_rating(horse.settled_rows(_mh(spark, data_dir)))


def apply_ratings(spark: SparkSession, data_dir: str,
                  split_date: str = horse.DEFAULT_SPLIT_DATE) -> DataFrame:
    return horse.apply_ratings(_mh(spark, data_dir), split_date)


def rating_join_rate(spark: SparkSession, data_dir: str,
                     split_date: str = horse.DEFAULT_SPLIT_DATE) -> DataFrame:
    return horse.rating_join_rate(apply_ratings(spark, data_dir, split_date))


def intersect_rated_horses(spark: SparkSession, data_dir: str,
                           split_date: str = horse.DEFAULT_SPLIT_DATE) -> DataFrame:
    return horse.intersect_rated_horses(_mh(spark, data_dir), split_date)


def career_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return horse.career_to_date(_mh(spark, data_dir))


def spell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return horse.spell_features(_mh(spark, data_dir))


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_features(_mh(spark, data_dir))


def prep_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.prep_market_features(_mh(spark, data_dir)).select(*market.PREP_COLUMNS)


def point_in_time_horse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each runner's horse rating from the races before its day only, for training."""
    return horse.point_in_time_horse_ratings(_mh(spark, data_dir))


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market, run-cycle and prior-rating features that win models are trained on."""
    return current.current_features(_mh(spark, data_dir))
