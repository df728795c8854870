"""Quality and betting results of stored model probabilities.

Every measure is a grouped aggregate over (model version, runner) rows, so
the work is one scan, a partial aggregate and a small shuffle of per-group
buffers.  AUC uses exact rank statistics from ``ranking.auc_by_group``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import dates, odds
from paddock.operators import history, ranking
from paddock.operators.scores import latest_scores

MARGINS = [1.00, 1.02, 1.05, 1.10, 1.20]
CLIP = 1e-15


def versioned_runners(market_history: DataFrame, runner_scores: DataFrame) -> DataFrame:
    """(model_version, runner) rows: latest score p with the runner's settled fields."""
    rn = history.runners(market_history).select(
        "win_market_id", "selection_id", "event_date", "win_odds", "win_result",
        odds.won_flag(F.col("win_result")).alias("won"))
    return latest_scores(runner_scores).join(rn, ["win_market_id", "selection_id"], "inner")


def score_quality(rows: DataFrame) -> DataFrame:
    """n, wins, AUC, log loss and Brier score per model version on settled runners."""
    res = F.upper(F.trim(F.col("win_result")))
    lab = (rows.filter(F.col("p").isNotNull() & res.isin("WINNER", "LOSER"))
           .withColumn("y", (res == "WINNER").cast("int")))
    q = F.least(F.greatest(F.col("p"), F.lit(CLIP)), F.lit(1.0 - CLIP))
    loss = -(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1.0 - q))
    base = lab.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("bigint").alias("wins"),
        F.avg(loss).alias("log_loss"), F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"))
    auc = ranking.auc_by_group(lab, ["model_version"], "p", "y")
    return base.join(auc, "model_version", "left").select(
        "model_version", "n", "wins", "auc", "log_loss", "brier")


def value_bets(rows: DataFrame) -> DataFrame:
    """Flat unit bets wherever the model beats the market's implied probability."""
    o, p = F.col("win_odds"), F.col("p")
    return (rows.filter(p.isNotNull() & o.isNotNull() & (o > 0) & (p > F.lit(1.0) / o))
            .withColumn("profit", odds.settle(F.col("won"), o, 1.0)))


def value_betting(rows: DataFrame) -> DataFrame:
    versions = rows.select("model_version").distinct()
    agg = value_bets(rows).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("bets"), F.sum("won").cast("bigint").alias("wins"),
        F.sum("profit").alias("profit"))
    j = versions.join(agg, "model_version", "left")
    bets = F.coalesce(F.col("bets"), F.lit(0).cast("bigint"))
    return j.select("model_version", bets.alias("bets"),
                    F.coalesce("wins", F.lit(0).cast("bigint")).alias("wins"),
                    F.coalesce("profit", F.lit(0.0)).alias("profit"),
                    F.coalesce(100.0 * F.col("profit") / F.col("bets"), F.lit(0.0)).alias("pot_pct"),
                    F.try_divide(F.col("wins"), F.col("bets")).alias("hit_rate"))


def margin_metrics(rows: DataFrame, margins: list[float] = MARGINS) -> DataFrame:
    """Bets, profit and POT at each margin, in one pass of conditional aggregates."""
    o, p = F.col("win_odds"), F.col("p")
    profit = odds.settle(F.col("won"), o, 1.0)
    aggs = []
    for i, m in enumerate(margins):
        bet = p.isNotNull() & o.isNotNull() & (p > F.lit(m) / (o + odds.EPS))
        aggs += [F.count_if(bet).alias(f"b{i}"), F.sum(F.when(bet, profit)).alias(f"p{i}")]
    wide = rows.groupBy("model_version").agg(*aggs)
    long = wide.select("model_version", F.explode(F.array(*[
        F.struct(F.lit(m).alias("margin"), F.col(f"b{i}").alias("bets"), F.col(f"p{i}").alias("profit"))
        for i, m in enumerate(margins)])).alias("r")).select("model_version", "r.*")
    return long.select("model_version", "margin", "bets",
                       F.coalesce("profit", F.lit(0.0)).alias("profit"),
                       F.coalesce(100.0 * F.col("profit") / F.col("bets"), F.lit(0.0)).alias("pot_pct"))


def monthly_betting(rows: DataFrame) -> DataFrame:
    bets = value_bets(rows).filter(F.col("event_date").isNotNull())
    return bets.groupBy("model_version", dates.month_key(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("bets"), F.sum("won").cast("bigint").alias("wins"),
        (F.avg("profit") * 100.0).alias("pot_pct"), F.count(F.lit(1)).cast("double").alias("staked"),
        F.coalesce(F.sum(F.when(F.col("won") == 1, F.col("win_odds"))), F.lit(0.0)).alias("returned"))


def month_extremes(monthly: DataFrame) -> DataFrame:
    pot = F.col("pot_pct")
    return monthly.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("months"), F.avg(pot).alias("mean_pot"),
        F.percentile(pot, 0.5).alias("median_pot"),
        F.count_if(pot > 0).alias("profitable_months"), F.count_if(pot < 0).alias("losing_months"),
        F.min_by("month", F.struct(-pot, F.col("month"))).alias("best_month"),
        F.min_by("month", F.struct(pot, F.col("month"))).alias("worst_month"))


def compare_months(monthly: DataFrame, a: str, b: str) -> DataFrame:
    ma = monthly.filter(F.col("model_version") == a).select(
        "month", F.col("bets").alias("bets_a"), F.col("pot_pct").alias("pot_a"),
        F.col("staked").alias("st_a"), F.col("returned").alias("re_a"))
    mb = monthly.filter(F.col("model_version") == b).select(
        "month", F.col("bets").alias("bets_b"), F.col("pot_pct").alias("pot_b"),
        F.col("staked").alias("st_b"), F.col("returned").alias("re_b"))
    both = ma.join(mb, "month", "inner")
    pooled = both.select(
        (100.0 * (F.sum("re_a") - F.sum("st_a")) / F.sum("st_a")).alias("a"),
        (100.0 * (F.sum("re_b") - F.sum("st_b")) / F.sum("st_b")).alias("b"))
    return both.select("month", "bets_a", "bets_b", "pot_a", "pot_b",
                       (F.col("pot_b") - F.col("pot_a")).alias("pot_diff"),
                       pooled.select("a").scalar().alias("pooled_pot_a"),
                       pooled.select("b").scalar().alias("pooled_pot_b"))
