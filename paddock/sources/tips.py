"""External tip feeds (a value model and a rank model) as canonical tables.

The feeds arrive as weekly or monthly CSV extracts with day-first dates,
market ids that may carry trailing zeros, selection ids as '123' or '123.0'
and percentages such as '12.5%' or '−3.1%' (a Unicode minus).  Each feed is
typed once and reduced to one row per (event_date, market_id, selection_id,
source_file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import dates, odds, text
from paddock.operators.history import latest_per_key

TIP_KEY = ["event_date", "market_id", "selection_id", "source_file"]

VALUE_COLUMNS = ["event_date", "track_name", "race_name", "race_number", "market_id",
                 "selection_id", "runner_number", "horse_name", "rp_rating", "win_bsp",
                 "win_result", "place_bsp", "place_result", "value_pct", "race_speed",
                 "speed_category", "early_speed", "late_speed", "source_file"]

RANK_COLUMNS = ["event_date", "track_name", "race_name", "race_number", "market_id",
                "selection_id", "runner_number", "horse_name", "model_rank", "win_result",
                "win_bsp", "place_result", "place_bsp", "source_file"]


def _flag_int(c: Column) -> Column:
    """Numeric result text as INT; NULL or unparsable text counts as 0."""
    return F.coalesce(F.trim(c).try_cast("double").cast("int"), F.lit(0))


def _one_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse rows repeating the tip key (deterministically, by content)."""
    rest = [c for c in columns if c not in TIP_KEY]
    return latest_per_key(df, TIP_KEY, [], rest).select(*columns)


def canonical_value_tips(value_tips: DataFrame) -> DataFrame:
    df = value_tips.select(
        dates.parse_day_first(F.col("event_date")).alias("event_date"),
        F.trim("track").alias("track_name"), F.trim("race_name").alias("race_name"),
        text.whole_number(F.col("race")).cast("int").alias("race_number"),
        text.strip_decimal_zeros(F.col("market")).alias("market_id"),
        text.whole_number(F.col("selection")).alias("selection_id"),
        F.col("number").alias("runner_number"), F.trim("horse").alias("horse_name"),
        odds.nan_to_null(F.col("rp")).alias("rp_rating"),
        odds.nan_to_null(F.col("win_bsp")).alias("win_bsp"),
        _flag_int(F.col("win_result")).alias("win_result"),
        odds.nan_to_null(F.col("place_bsp")).alias("place_bsp"),
        _flag_int(F.col("place_result")).alias("place_result"),
        text.parse_percentage(F.col("value")).alias("value_pct"),
        odds.nan_to_null(F.col("race_speed")).alias("race_speed"),
        F.trim("speed_category").alias("speed_category"),
        odds.nan_to_null(F.col("early_speed")).alias("early_speed"),
        odds.nan_to_null(F.col("late_speed")).alias("late_speed"),
        F.trim("source_file").alias("source_file"))
    return _one_per_key(df, VALUE_COLUMNS)


def canonical_rank_tips(rank_tips: DataFrame) -> DataFrame:
    df = rank_tips.select(
        dates.parse_day_first(F.col("event_date")).alias("event_date"),
        F.trim("track").alias("track_name"), F.trim("race_name").alias("race_name"),
        F.col("race").alias("race_number"),
        text.strip_decimal_zeros(F.col("market_id")).alias("market_id"),
        text.whole_number(F.col("selection_id")).alias("selection_id"),
        F.col("number").alias("runner_number"), F.trim("horse").alias("horse_name"),
        F.col("rank").alias("model_rank"), F.trim("win_result").alias("win_result"),
        odds.nan_to_null(F.col("win_bsp")).alias("win_bsp"),
        F.trim("place_result").alias("place_result"),
        odds.nan_to_null(F.col("place_bsp")).alias("place_bsp"),
        F.trim("source_file").alias("source_file"))
    return _one_per_key(df, RANK_COLUMNS)
