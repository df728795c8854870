"""Text normalisation for names, ids and labels (Column -> Column)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by name normalisation: Unicode letters, decimal digits,
# underscore and white space.  Everything else (dots, apostrophes, dashes,
# brackets) is deleted.
_NOT_NAME_CHAR = r"(?U)[^\p{L}\p{Nd}_\s]"
_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def norm_name(c: Column) -> Column:
    """Fold a track or horse name into a join key.

    lower-case and trim; delete every character that is not a letter, digit,
    underscore or white space; collapse white-space runs to one space; an
    empty result is NULL.  'St. Leonard's ' and 'st leonards' give one key.
    """
    s = F.regexp_replace(F.lower(c), _EDGE_SPACE, "")
    s = F.regexp_replace(s, _NOT_NAME_CHAR, "")
    s = F.regexp_replace(s, _SPACE_RUN, " ")
    return F.nullif(s, F.lit(""))


def token_sort(c: Column) -> Column:
    """Split on white space, sort the tokens, join them with one space."""
    tokens = F.filter(F.split(c, _SPACE_RUN), lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(tokens), " ")


def race_no_from_market_name(name: Column) -> Column:
    """The integer after a leading 'R' in a market name ('R5 1200m' -> 5)."""
    return (F.nullif(F.regexp_extract(name, r"^R(\d+)", 1), F.lit(""))).try_cast("int")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with '' and 'NaN' read as missing."""
    t = F.trim(c)
    return F.when(t.isin("", "NaN"), None).otherwise(t)


def strip_decimal_zeros(c: Column) -> Column:
    """'1.2000000010' -> '1.200000001'; '123.0' -> '123'; text without a dot is kept."""
    t = F.trim(c)
    stripped = F.regexp_replace(F.regexp_replace(t, r"0+$", ""), r"\.$", "")
    return F.when(t.contains("."), stripped).otherwise(t)


def whole_number(c: Column) -> Column:
    """Text holding a whole number, optionally with a '.0' ending, as BIGINT."""
    t = F.trim(c)
    digits = F.regexp_extract(t, r"^(-?\d+)(\.0+)?$", 1)
    return (F.nullif(digits, F.lit(""))).try_cast("bigint")


def parse_percentage(c: Column) -> Column:
    """'12.5%' -> 12.5 and '−3.1%' (a Unicode minus) -> -3.1; '' -> NULL."""
    t = F.translate(F.trim(c), "−%", "-")
    return (F.nullif(F.trim(t), F.lit(""))).try_cast("double")


def saddle_cloth_number(runner_name: Column) -> Column:
    """The integer before a leading '. ' ('3. Name' -> 3), else NULL."""
    return (F.nullif(F.regexp_extract(runner_name, r"^(\d+)\. ", 1), F.lit(""))).try_cast("int")


def strip_saddle_cloth(runner_name: Column) -> Column:
    """The runner name without a leading '3. ' number."""
    return F.regexp_replace(runner_name, r"^\d+\. ", "")


def title_case(c: Column) -> Column:
    return F.initcap(c)
