"""Stable keys of meetings, races, runners and experiences (Column -> Column)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RACE_PREFIX = "bfr_"
MEETING_PREFIX = "bfm_"


def race_key(win_market_id: Column, prefix: str = RACE_PREFIX) -> Column:
    return F.concat(F.lit(prefix), win_market_id)


def runner_key(race_id: Column, selection_id: Column) -> Column:
    return F.concat(race_id, F.lit("_"), selection_id.cast("string"))


def meeting_key(track_name_norm: Column, event_date: Column,
                prefix: str = MEETING_PREFIX) -> Column:
    """prefix + first 10 hex digits of sha1(normalised track | yyyy-MM-dd); a missing track is empty text."""
    text = F.concat(F.coalesce(track_name_norm, F.lit("")), F.lit("|"),
                    F.coalesce(F.date_format(event_date, "yyyy-MM-dd"), F.lit("NaT")))
    return F.concat(F.lit(prefix), F.substring(F.sha1(text), 1, 10))


def experience_key(strategy_id: Column, race_id: Column, runner_id: Column,
                   action: Column) -> Column:
    """First 20 hex digits of sha1(strategy|race|runner|action)."""
    text = F.concat_ws("|", strategy_id, race_id, runner_id, action)
    return F.substring(F.sha1(text), 1, 20)


def track_abbrev(track_name_norm: Column) -> Column:
    return F.upper(F.substring(track_name_norm, 1, 5))


def market_decimal(market_id: Column) -> Column:
    """Market id as an exact decimal, so '1.20' and '1.2' compare equal."""
    return (F.trim(market_id)).try_cast("decimal(38,18)")
