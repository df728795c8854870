"""Scored runners for the races, picks and selections views.

``model_free_score`` turns stored probabilities into the served numbers:
probabilities normalised within each race, implied probability from the
odds (or a uniform field-size fallback) and the probability edge.  The views
filter, rank and group those rows; every global ordering with a limit is a
bounded top-k (TakeOrderedAndProject), never a full sort into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import bands, dates, odds, text
from paddock.operators import history
from paddock.operators.scores import latest_scores
from paddock.sources import book

SCORED_COLUMNS = ["event_date", "track", "race_no", "win_market_id", "selection_id",
                  "selection_name", "model_prob", "win_odds", "implied_prob", "edge"]


def model_free_score(market_history: DataFrame, runner_scores: DataFrame, model_version: str,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Serve stored probabilities: race-normalised, with implied probability and edge."""
    rows = history.runners(history.markets_between(market_history, start, end))
    # Without a range, rows without a date stay too.
    rn = rows.where(dates.between(F.col("event_date"), start, end))
    sc = latest_scores(runner_scores, model_version).select("win_market_id", "selection_id", "p")
    j = rn.join(sc, ["win_market_id", "selection_id"], "left")
    race = Window.partitionBy("event_date", "win_market_id")
    total = F.sum("p").over(race)
    model_prob = F.when(F.col("p").isNotNull() & (total != 0), F.col("p") / total)
    implied = F.coalesce(odds.implied_prob(F.col("win_odds")),
                         F.lit(1.0) / F.count(F.lit(1)).over(race))
    out = j.select("event_date", "track", "race_no", "win_market_id", "selection_id",
                   "selection_name", model_prob.alias("model_prob"), "win_odds",
                   implied.alias("implied_prob"))
    served_odds = F.when(F.col("win_odds") > 0, F.col("win_odds")).otherwise(
        F.lit(1.0) / F.col("implied_prob"))
    return out.select("event_date", "track", "race_no", "win_market_id", "selection_id",
                      "selection_name", "model_prob", served_odds.alias("win_odds"),
                      "implied_prob", (F.col("model_prob") - F.col("implied_prob")).alias("edge"))


def day_summary(scored: DataFrame) -> DataFrame:
    """Per day: distinct races, runners and scored runners."""
    return scored.groupBy("event_date").agg(
        F.count_distinct("win_market_id").alias("races"), F.count(F.lit(1)).alias("runners"),
        F.count("model_prob").alias("scored"))


@F.pandas_udf(T.StringType())
def _pick_summary(p: pd.Series, implied: pd.Series, edge: pd.Series) -> pd.Series:
    """One explanatory sentence per pick (Python formatting: exact ties to even)."""
    out = []
    for pv, iv, ev in zip(p, implied, edge):
        parts = [f"Model rates this horse at {100 * pv:.1f}% chance to win"]
        if pd.notna(iv) and iv > 0:
            parts.append(f"Market odds imply {100 * iv:.1f}% chance")
            if pd.notna(ev) and ev > 0:
                parts.append(f"+{100 * ev:.1f}% edge over market")
            elif pd.notna(ev) and ev < 0:
                parts.append(f"{100 * ev:.1f}% below market expectations")
        out.append(". ".join(parts) + ".")
    return pd.Series(out)


def top_picks(day: DataFrame, k: int = 10) -> DataFrame:
    """The k most likely winners of a day with a confidence band and a sentence."""
    if not 1 <= k <= 50:
        raise ValueError("k must lie in 1..50")
    order = [F.col("model_prob").desc(), F.col("win_market_id").asc(), F.col("selection_id").asc()]
    best = day.filter(F.col("model_prob").isNotNull()).orderBy(*order).limit(k)
    ranked = best.withColumn("pick_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "pick_rank", "event_date", "track", "race_no", "win_market_id", "selection_id",
        "selection_name", "model_prob", bands.confidence_band(F.col("model_prob")).alias("confidence"),
        "win_odds", "implied_prob", "edge",
        _pick_summary(F.col("model_prob"), F.col("implied_prob"), F.col("edge")).alias("summary"))


def card_top3(day: DataFrame) -> DataFrame:
    """The three most likely runners of each race card."""
    w = Window.partitionBy("win_market_id").orderBy(F.col("model_prob").desc(), "selection_id")
    return (day.filter(F.col("model_prob").isNotNull())
            .withColumn("card_rank", F.row_number().over(w)).filter(F.col("card_rank") <= 3)
            .select("win_market_id", F.col("card_rank").cast("int"), "selection_id",
                    "selection_name", "model_prob", "win_odds"))


def value_selections(scored: DataFrame, margin: float = 1.05, top: int | None = None,
                     race: Sequence[str] = ("event_date", "win_market_id")) -> DataFrame:
    """Runners whose probability beats the margin-scaled implied probability."""
    if margin < 1.0:
        raise ValueError("margin must be >= 1.0")
    em = odds.edge_margin(F.col("model_prob"), F.col("implied_prob"), margin)
    rows = scored.withColumn("edge_margin", em).filter(F.col("edge_margin") > 0)
    if top is not None:
        if top < 1:
            raise ValueError("top must be >= 1")
        w = Window.partitionBy(*race).orderBy(F.col("edge_margin").desc(), "selection_id")
        rows = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).drop("_r")
    return rows


def selection_order() -> list:
    return [F.col("event_date").asc(), F.col("edge_margin").desc(),
            F.col("win_market_id").asc(), F.col("selection_id").asc()]


def selections(scored: DataFrame, margin: float = 1.05, top: int | None = None,
               limit: int = 5000) -> DataFrame:
    """The first ``limit`` value selections in date then edge order, numbered."""
    rows = value_selections(scored, margin, top).orderBy(*selection_order()).limit(limit)
    return rows.select(
        F.row_number().over(Window.orderBy(*selection_order())).cast("int").alias("position"),
        "event_date", "track", "race_no", "win_market_id", "selection_id", "selection_name",
        "win_odds", "model_prob", "implied_prob", "edge_margin")


def selections_limited(scored: DataFrame, margin: float = 1.05, top: int | None = None,
                       limit: int = 5000) -> DataFrame:
    """One row: how many rows qualified and whether the limit cut them."""
    n = value_selections(scored, margin, top).select(F.count(F.lit(1))).scalar()
    return scored.sparkSession.range(1).select(n.alias("qualified"), (n > limit).alias("limited"))


def selection_filters(scored: DataFrame, margin: float = 1.05, top: int | None = None) -> DataFrame:
    """Each track of the value selections with its race numbers and months, all in order."""
    return (value_selections(scored, margin, top).groupBy("track")
            .agg(F.sort_array(F.collect_set("race_no")).alias("race_nos"),
                 F.sort_array(F.collect_set(F.date_format("event_date", "yyyy-MM"))).alias("months"))
            .orderBy("track"))


def race_groups(sel: DataFrame) -> DataFrame:
    """Selections grouped per race, in race order."""
    g = sel.groupBy("event_date", "track", "race_no", "win_market_id").agg(
        F.count(F.lit(1)).alias("n_selections"), F.max("edge_margin").alias("best_edge"),
        F.array_sort(F.collect_list(F.struct((-F.col("edge_margin")).alias("k"),
                                             F.col("selection_id").alias("s")))).alias("_l"))
    return (g.select("event_date", "track", "race_no", "win_market_id", "n_selections",
                     "best_edge", F.transform("_l", lambda x: x["s"]).alias("selection_ids"))
            .orderBy(F.col("event_date").asc_nulls_last(), F.col("track").asc_nulls_last(),
                     F.col("race_no").asc_nulls_last(), "win_market_id"))


def dashboard_counts(sel: DataFrame) -> DataFrame:
    return sel.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("model_prob") >= 0.20).alias("n_prob_20"),
        F.count_if(F.col("edge_margin") >= 0.10).alias("n_edge_10"),
        F.count_distinct("win_market_id").alias("n_races"),
        F.count_distinct("track").alias("n_tracks"))


def top_n_per_race(scored: DataFrame, n: int = 2) -> DataFrame:
    """Per race, the n runners with the largest positive edge."""
    if n < 1:
        raise ValueError("n must be >= 1")
    w = Window.partitionBy("win_market_id").orderBy(F.col("edge").desc(), "selection_id")
    return (scored.filter(F.col("edge") > 0)
            .withColumn("race_rank", F.row_number().over(w)).filter(F.col("race_rank") <= n)
            .select("win_market_id", "selection_id", F.col("race_rank").cast("int"),
                    "event_date", "edge", "model_prob", "win_odds"))


def edge_variants(market_history: DataFrame, runner_scores: DataFrame, model_version: str,
                  margin: float = 1.05) -> DataFrame:
    """The three edge measures side by side on raw (not race-normalised) scores."""
    rn = history.runners(market_history).select("win_market_id", "selection_id", "win_odds")
    sc = latest_scores(runner_scores, model_version).select("win_market_id", "selection_id", "p")
    j = rn.join(sc, ["win_market_id", "selection_id"], "inner").filter(
        (F.col("p") > 0) & (F.col("win_odds") > 0))
    p, o = F.col("p"), F.col("win_odds")
    implied = odds.implied_prob(o)
    return j.select("win_market_id", "selection_id", "p", "win_odds",
                    implied.alias("implied_prob"), odds.edge_prob(p, o).alias("edge_prob"),
                    odds.edge_margin(p, implied, margin).alias("edge_margin"),
                    odds.edge_odds(p, o, margin).alias("edge_odds"))


def live_selections(latest: DataFrame, catalogue: DataFrame, runner_scores: DataFrame, model_version: str,
                    margin: float = 1.05, top: int | None = None) -> DataFrame:
    """Runners of catalogued live markets whose stored probability beats the latest price by ``margin``.

    ``latest`` holds the latest polled odds.  Probabilities are used as stored,
    since part of a field may be unscored.  ``top`` keeps that many per market.
    """
    markets = book.latest_catalogue(catalogue).select(
        "market_id", dates.local_date(F.col("market_start_time")).alias("event_date"),
        F.coalesce(F.nullif(F.col("event.venue"), F.lit("")), F.col("event.name")).alias("venue"),
        text.race_no_from_market_name(F.col("market_name")).alias("race_no"))
    names = book.catalogue_runners(catalogue).groupBy("market_id", "selection_id").agg(
        F.max("runner_name").alias("selection_name"))
    probs = latest_scores(runner_scores, model_version).select(
        F.col("win_market_id").alias("market_id"), "selection_id", F.col("p").alias("model_prob"))
    price = odds.nan_to_null(F.col("win_odds"))
    implied = F.when(price > 0, odds.implied_prob_eps(price))
    rows = (latest.select("market_id", "selection_id", price.alias("win_odds"), implied.alias("implied_prob"))
            .join(markets, "market_id").join(probs, ["market_id", "selection_id"])
            .join(names, ["market_id", "selection_id"], "left"))
    return value_selections(rows, margin, top, race=["market_id"]).select(
        "event_date", "venue", "race_no", "market_id", "selection_id",
        F.coalesce("selection_name", F.col("selection_id").cast("string")).alias("selection_name"),
        "win_odds", "model_prob", "implied_prob", "edge_margin")


def settle_selections(selections: DataFrame, runners: DataFrame) -> DataFrame:
    """Live selections with what became of them: result, profit of a unit stake, and whether they beat the starting price.

    ``runners`` are current runner rows, so a re-settled result replaces the
    earlier one.  Bets on removed runners are void.  A selection without a
    result stays, with an open profit.
    """
    outcome = F.upper(F.trim(F.col("win_result")))
    results = runners.select(F.col("win_market_id").alias("market_id"), "selection_id", outcome.alias("result"),
                             odds.nan_to_null(F.col("win_bsp")).alias("win_bsp"))
    price, result = F.col("win_odds"), F.col("result")
    profit = (F.when(result == "WINNER", price - 1.0).when(result == "REMOVED", 0.0)
              .when(result.isNotNull(), -1.0))
    return (selections.select("event_date", "market_id", "selection_id", "win_odds")
            .join(results, ["market_id", "selection_id"], "left")
            .select("event_date", "market_id", "selection_id", "win_odds", "result", profit.alias("profit"), "win_bsp",
                    (price > F.col("win_bsp")).alias("beat_price")))


def trading_report(settled: DataFrame) -> DataFrame:
    """Per day: bets, bets still open, profit, and the share of known starting prices that were beaten."""
    return settled.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if(F.col("result").isNull()).alias("open_bets"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
        F.avg(F.col("beat_price").cast("int")).alias("beaten_share"))
