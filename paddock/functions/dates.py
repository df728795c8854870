"""Calendar helpers (Column -> Column), independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Racing is local to UTC+10; a meeting's calendar day is taken there.
LOCAL_OFFSET_HOURS = 10
_MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so it never depends on the session or
    host time zone.
    """
    shifted = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def event_date(local_meeting_date: Column, market_start_time: Column) -> Column:
    """The meeting date, else the local date of the market start."""
    return F.coalesce(local_meeting_date, local_date(market_start_time))


def parse_day_first(text: Column) -> Column:
    """d/m/yyyy text (with or without leading zeros) as DATE; bad text -> NULL."""
    return F.to_date(F.try_to_timestamp(F.trim(text), F.lit("d/M/yyyy")))


def month_key(d: Column) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(d, "yyyy-MM")


def local_start(d: Column, hhmmss: Column) -> Column:
    """A date plus 'HH:MM:SS' local time (midnight when missing) as TIMESTAMP_NTZ."""
    text = F.concat_ws(" ", F.date_format(d, "yyyy-MM-dd"), F.coalesce(hhmmss, F.lit("00:00:00")))
    # Parsed and rendered back in the session zone, so the wall clock is kept.
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def midnight_ntz(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def between(day: Column, start: str | None, end: str | None) -> Column:
    """Whether a date lies from ``start`` to ``end``, both included; None leaves a side open."""
    out = F.lit(True)
    if start is not None:
        out = out & (day >= F.lit(start).cast("date"))
    if end is not None:
        out = out & (day <= F.lit(end).cast("date"))
    return out
