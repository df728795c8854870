"""Strategy grids and their back-test against scored runners.

A strategy bets on the runners whose odds-unit edge over the model price is
positive, after optional probability, odds and race-attribute filters, taking
the ``top_n`` best edges of each race at a flat stake.

The grid stays a table, whatever its size.  A positive edge means a margin above
1 / (model_prob * win_odds), so margins are dealt into bands and a runner is joined
with the bands from its own least margin on.  Strategies that rank runners alike
are ranked once, and read their bets off that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import dates, odds
from paddock.operators import history
from paddock.operators.scores import latest_scores

# Runner columns a strategy filter may name; other filter keys are ignored.
FILTER_COLUMNS = ["track", "state_code", "racing_type", "race_type", "distance"]

# Bands of margins at most; a runner meets each of them once.
MARGIN_BANDS = 32

BET_COLUMNS = ["grid_id", "strategy_id", "win_market_id", "selection_id", "event_date",
               "track", "model_prob", "win_odds", "edge", "won_flag", "stake", "profit"]


def _as_list(arr: Column, elem: str) -> Column:
    """An empty or NULL list counts as [NULL] (no bound)."""
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, arr).otherwise(
        F.array(F.lit(None).cast(elem)))


def _fmt2(c: Column) -> Column:
    return F.format_string("%.2f", c)


def strategy_grid(grids: DataFrame) -> DataFrame:
    """Expand grid definitions into one row per concrete strategy.

    The Cartesian product of margins x top_ns x stakes x min_model_probs x
    max_win_odds, then one strategy per value of every list-valued filter.
    Ids spell out the parameters, so equal parameters give equal ids.
    """
    entries = F.map_entries(F.from_json(F.col("filters"), "map<string,string>"))
    # Each filter key with its candidate values: a JSON list fans out, a scalar stays.
    options = F.transform(entries, lambda e: F.struct(
        e["key"].alias("key"),
        F.when(F.trim(e["value"]).startswith("["),
               F.from_json(e["value"], "array<string>"))
        .otherwise(F.array(e["value"])).alias("values")))
    empty = F.array(F.array().cast("array<struct<key:string,value:string>>"))
    combos = F.aggregate(
        options, empty,
        lambda acc, o: F.flatten(F.transform(acc, lambda a: F.transform(
            o["values"], lambda v: F.concat(a, F.array(F.struct(o["key"].alias("key"),
                                                                 v.alias("value"))))))))
    df = (grids
          .withColumn("margin", F.explode(_as_list(F.col("margins"), "double")))
          .withColumn("top_n", F.explode(_as_list(F.col("top_ns"), "int")))
          .withColumn("stake", F.explode(_as_list(F.col("stakes"), "double")))
          .withColumn("min_model_prob", F.explode(_as_list(F.col("min_model_probs"), "double")))
          .withColumn("max_win_odds", F.explode(_as_list(F.col("max_win_odds"), "double")))
          .withColumn("combo", F.explode(F.coalesce(combos, empty))))
    suffix = F.array_join(F.transform(F.col("combo"), lambda kv: F.concat(
        F.lit("_"), kv["key"], F.coalesce(kv["value"], F.lit("None")))), "")
    sid = F.concat(
        F.lit("margin_"), _fmt2(F.col("margin")),
        F.lit("_top"), F.coalesce(F.col("top_n").cast("string"), F.lit("all")),
        F.lit("_stake"), _fmt2(F.col("stake")),
        F.when(F.col("min_model_prob").isNotNull(),
               F.concat(F.lit("_minprob"), _fmt2(F.col("min_model_prob")))).otherwise(F.lit("")),
        F.when(F.col("max_win_odds").isNotNull(),
               F.concat(F.lit("_maxodds"), _fmt2(F.col("max_win_odds")))).otherwise(F.lit("")),
        suffix)
    filters_json = F.when(F.size(F.col("combo")) == 0, F.lit("{}")).otherwise(
        F.to_json(F.map_from_entries(F.col("combo"))))
    return df.select("grid_id", sid.alias("strategy_id"), "margin", "top_n", "stake",
                     "min_model_prob", "max_win_odds", filters_json.alias("filters"), "version")


def scored_runners(market_history: DataFrame, runner_scores: DataFrame,
                   model_version: str) -> DataFrame:
    """Current runners with their latest stored probability for one version.

    Columns: runner keys, event_date, track (normalised), state_code, distance,
    racing_type, race_type, win_odds, won_flag, model_prob (NULL when unscored).
    """
    return with_probability(market_history, latest_scores(runner_scores, model_version).select(
        "win_market_id", "selection_id", F.col("p").alias("model_prob")))


def with_probability(market_history: DataFrame, probabilities: DataFrame) -> DataFrame:
    """The columns of ``scored_runners`` with the given model_prob per (win_market_id, selection_id)."""
    rn = history.runners(market_history, ["state_code", "distance", "racing_type", "race_type"])
    return (rn.join(probabilities, ["win_market_id", "selection_id"], "left")
            .select("win_market_id", "selection_id", "event_date",
                    F.col("track_name_norm").alias("track"), "state_code", "distance",
                    "racing_type", "race_type", "win_odds",
                    odds.won_flag(F.col("win_result")).alias("won_flag"), "model_prob"))


def require_values(df: DataFrame, checks: dict[str, DataFrame]) -> DataFrame:
    """``df`` that fails when it is read and a checked input holds no value.

    ``checks`` maps a label to a one-column DataFrame; when that column has
    no non-NULL value the query raises.  Each check is a scalar subquery over
    the raw input (a scan and a partial count, no shuffle) evaluated inside
    the same query instead of as extra jobs.
    """
    cond = F.lit(True)
    for label, values in checks.items():
        n = values.select(F.count(values.columns[0])).scalar()
        cond = cond & F.when(n == 0, F.raise_error(F.lit(f"every {label} is NULL: nothing to back-test"))
                             .cast("boolean")).otherwise(F.lit(True))
    return df.filter(cond)


def value_checks(market_history: DataFrame, runner_scores: DataFrame, model_version: str) -> dict:
    """Raw-input probes: any stored probability of the version, any usable price."""
    p = odds.nan_to_null(F.col("model_prob"))
    probs = runner_scores.filter(F.col("model_version") == model_version).select(p.alias("model_prob"))
    prices = market_history.select(history.win_odds(F.col("win_preplay_last_price_taken"),
                                                    F.col("win_bsp")).alias("win_odds"))
    return {"model_prob": probs, "win_odds": prices}


def _params(filters: Column) -> Column:
    """The strategy's parameters as a JSON object with sorted keys."""
    return F.to_json(F.struct(
        F.map_from_entries(F.array_sort(F.map_entries(filters))).alias("filters"), "margin", "max_win_odds",
        "min_model_prob", "stake", "top_n", "version"), {"ignoreNullFields": "false"})


def with_ranking_group(strategies: DataFrame) -> DataFrame:
    """Strategies with their wanted runner values (f_track ...), ``params`` and ranking group ``gid``.

    Margin, probability and odds bounds and filters decide which runners
    qualify and in what order; top_n and stake only cut and size that order.
    Strategies that share the former are one group.
    """
    filters = F.coalesce(F.from_json("filters", "map<string,string>"), F.create_map().cast("map<string,string>"))
    wanted = {f"f_{c}": F.when(F.map_contains_key(filters, F.lit(c)), F.coalesce(F.try_element_at(filters, F.lit(c)), F.lit("")))
              for c in FILTER_COLUMNS}
    group = F.to_json(F.struct("margin", "min_model_prob", "max_win_odds", *wanted), {"ignoreNullFields": "false"})
    return strategies.withColumns(wanted).withColumns({
        "gid": F.xxhash64(group), "params": _params(filters),
        # Without a top_n, a strategy may back all runners of a race.
        "top_n": F.coalesce("top_n", F.lit(2 ** 31 - 1))})


def _qualifies() -> Column:
    """Does the runner row pass its group's bounds, filters and positive edge?"""
    p, o = F.col("model_prob"), F.col("win_odds")
    passed = (F.coalesce(p >= F.col("min_model_prob"), F.col("min_model_prob").isNull())
              & F.coalesce(o <= F.col("max_win_odds"), F.col("max_win_odds").isNull()) & (F.col("edge") > 0))
    for c in FILTER_COLUMNS:
        want = F.col(f"f_{c}")
        equal = F.col(c) == (want.try_cast("double") if c == "distance" else want)
        passed = passed & (want.isNull() | F.coalesce(equal, F.lit(False)))
    return passed


def backtest(scored: DataFrame, strategies: DataFrame) -> DataFrame:
    """Bets of every strategy: one row per (strategy, runner) bet.

    Besides the bet columns the rows keep the race context (state_code,
    distance, racing_type, race_type) and the strategy's ``params`` JSON.
    """
    members = with_ranking_group(strategies)
    groups = members.groupBy("gid", "margin", "min_model_prob", "max_win_odds", *[f"f_{c}" for c in FILTER_COLUMNS]).agg(
        F.max("top_n").alias("max_top"))
    cuts = members.select(F.percentile_approx("margin", [i / MARGIN_BANDS for i in range(1, MARGIN_BANDS)])
                          .alias("cuts")).select(F.array_distinct("cuts")).scalar()
    band = lambda margin: F.size(F.filter(F.col("cuts"), lambda c: c <= margin))
    # Rounding may put the least margin a little too high; the edge itself decides.
    least = F.lit(1 - 1e-9) / (F.col("model_prob") * F.col("win_odds"))
    base = (scored.filter(F.col("model_prob").isNotNull() & F.col("win_odds").isNotNull())
            .filter((F.col("model_prob") > 0) & (F.col("win_odds") > 0))
            # The ranking reuses this partitioning as long as the groups are few enough to be sent to every task.
            .repartition("win_market_id").withColumn("cuts", cuts)
            .withColumn("band", F.explode(F.sequence(band(least), F.size("cuts")))).drop("cuts"))
    edge = odds.edge_odds(F.col("model_prob"), F.col("win_odds"), F.col("margin"))
    found = (base.join(groups.withColumn("cuts", cuts).withColumn("band", band(F.col("margin"))).drop("cuts"), "band")
             .withColumn("edge", edge).filter(_qualifies()))
    order = Window.partitionBy("gid", "win_market_id").orderBy(F.desc("edge"), F.asc("selection_id"))
    ranked = (found.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= F.col("max_top"))
              .drop("margin", "min_model_prob", "max_win_odds", "max_top"))
    bets = (ranked.join(members.select("gid", "grid_id", "strategy_id", "top_n", "stake", "params"), "gid")
            .filter(F.col("_rank") <= F.col("top_n")))
    return bets.select(
        "grid_id", "strategy_id", "win_market_id", "selection_id", "event_date", "track",
        "model_prob", "win_odds", "edge", "won_flag", "stake",
        odds.settle(F.col("won_flag"), F.col("win_odds"), F.col("stake")).alias("profit"),
        "state_code", "distance", "racing_type", "race_type", "params")


def backtest_metrics(bets: DataFrame, strategies: DataFrame) -> DataFrame:
    """Per strategy: bets, wins, hit rate, mean edge, staked, profit, POT.

    Strategies without bets are kept with zeros.  ``pot_pct`` is 100 x mean
    profit per bet, which is not profit over stake unless stakes are 1.
    """
    m = bets.groupBy("grid_id", "strategy_id").agg(
        F.count(F.lit(1)).alias("bets"), F.sum("won_flag").cast("bigint").alias("wins"),
        F.avg("edge").alias("mean_edge"), F.sum("stake").alias("total_staked"),
        F.sum("profit").alias("total_profit"), F.avg("profit").alias("_mean_profit"))
    out = strategies.select("grid_id", "strategy_id").join(m, ["grid_id", "strategy_id"], "left")
    zero = F.lit(0.0)
    return out.select(
        "grid_id", "strategy_id",
        F.coalesce("bets", F.lit(0).cast("bigint")).alias("bets"),
        F.coalesce("wins", F.lit(0).cast("bigint")).alias("wins"),
        F.coalesce(F.try_divide(F.col("wins"), F.col("bets")), zero).alias("hit_rate"),
        F.coalesce("mean_edge", zero).alias("mean_edge"),
        F.coalesce("total_staked", zero).alias("total_staked"),
        F.coalesce("total_profit", zero).alias("total_profit"),
        F.coalesce(F.col("_mean_profit") * 100.0, zero).alias("pot_pct"))


def backtest_by_track(bets: DataFrame) -> DataFrame:
    """Per strategy and track (NULL tracks grouped together): bets, profit, POT."""
    return bets.groupBy("grid_id", "strategy_id", "track").agg(
        F.count(F.lit(1)).alias("bets"), F.sum("profit").alias("profit"),
        (F.avg("profit") * 100.0).alias("pot_pct"))


def monthly_stability(bets: DataFrame) -> DataFrame:
    """Per strategy and month with a bet: bets, profit and POT."""
    return bets.groupBy("grid_id", "strategy_id", dates.month_key(F.col("event_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("bets"), F.sum("profit").alias("profit"),
        (F.avg("profit") * 100.0).alias("pot_pct"))


def daily_balances(bets: DataFrame) -> DataFrame:
    """Per strategy and betting day: the day's result, and the balance after it, which starts at 0."""
    days = bets.groupBy("grid_id", "strategy_id", "event_date").agg(F.sum("profit").alias("result"))
    so_far = Window.partitionBy("grid_id", "strategy_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum("result").over(so_far))


def strategy_drawdown(balances: DataFrame) -> DataFrame:
    """How deep each strategy's balance fell from an earlier height, and the most losing days in a row."""
    strategy = ["grid_id", "strategy_id"]
    so_far = Window.partitionBy(*strategy).orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    loses = F.col("result") < -1e-9
    # Losing days in a row have the same number of other days before them.
    days = balances.withColumns({"peak": F.greatest(F.lit(0.0), F.max("balance").over(so_far)),
                                 "others": F.count_if(~loses).over(so_far)})
    runs = days.groupBy(*strategy, "others").agg(F.count_if(loses).alias("losing"))
    return (days.groupBy(*strategy).agg(
        F.count(F.lit(1)).alias("betting_days"), F.max_by("balance", "event_date").alias("final_balance"),
        F.max("peak").alias("peak_balance"), F.max(F.col("peak") - F.col("balance")).alias("max_drawdown"))
        .join(runs.groupBy(*strategy).agg(F.max("losing").alias("longest_losing_run")), strategy))
