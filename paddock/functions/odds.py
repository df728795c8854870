"""Prices, probabilities, edges and bet settlement (Column -> Column).

Three different edge measures coexist in the betting tools and are kept as
three separately named functions; they are never interchangeable:

* ``edge_prob``   probability gap        p - 1/odds
* ``edge_margin`` margin-scaled gap      p - (1/odds) * margin   (larger margin is stricter)
* ``edge_odds``   odds-unit edge         odds - (1/p) / margin   (larger margin is looser)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-9


def nan_to_null(c: Column) -> Column:
    """NaN read as missing, so only NULL flows downstream."""
    return F.nanvl(c, F.lit(None).cast("double"))


def zero_to_null(c: Column) -> Column:
    return F.when(c == 0, None).otherwise(c)


def implied_prob(odds: Column) -> Column:
    """1/odds for positive odds, else NULL."""
    return F.when(odds > 0, F.lit(1.0) / odds)


def implied_prob_eps(odds: Column) -> Column:
    """1/(odds + 1e-9), the smoothed variant used in experience rows."""
    return F.try_divide(F.lit(1.0), odds + F.lit(EPS))


def edge_prob(p: Column, odds: Column) -> Column:
    return p - implied_prob(odds)


def edge_margin(p: Column, implied: Column, margin: Column | float) -> Column:
    return p - implied * (margin if isinstance(margin, Column) else F.lit(margin))


def edge_odds(p: Column, odds: Column, margin: Column | float) -> Column:
    m = margin if isinstance(margin, Column) else F.lit(margin)
    return odds - F.try_divide(F.try_divide(F.lit(1.0), p), m)


def won_flag(result: Column) -> Column:
    """1 when the settled result is WINNER (case and spaces ignored), else 0."""
    return F.coalesce((F.upper(F.trim(result)) == "WINNER").cast("int"), F.lit(0))


def settle(won: Column, odds: Column, stake: Column | float = 1.0) -> Column:
    """Profit of a back bet: stake*(odds-1) when won, else -stake."""
    s = stake if isinstance(stake, Column) else F.lit(float(stake))
    return F.when(won == 1, s * (odds - 1.0)).otherwise(-s)
