"""The strategy back-test against a brute-force Python version, plus its laws."""

import itertools
import json
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from paddock.operators import backtest as bt
from paddock.plans import backtest as pb
from paddock.plans.oracles import UNIFIED, latest_score

FILTER_COLUMNS = ["track", "state_code", "racing_type", "race_type", "distance"]


def records(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def brute_grid(grids):
    out = []
    for g in grids:
        def lst(v):
            return list(v) if v else [None]
        filters = json.loads(g["filters"]) if g["filters"] else {}
        options = [[(k, x) for x in (v if isinstance(v, list) else [v])] for k, v in filters.items()]
        for m, t, s, p, o in itertools.product(lst(g["margins"]), lst(g["top_ns"]), lst(g["stakes"]),
                                               lst(g["min_model_probs"]), lst(g["max_win_odds"])):
            for combo in itertools.product(*options) if options else [()]:
                sid = f"margin_{m:.2f}_top{t}_stake{s:.2f}"
                sid += f"_minprob{p:.2f}" if p is not None else ""
                sid += f"_maxodds{o:.2f}" if o is not None else ""
                sid += "".join(f"_{k}{v}" for k, v in combo)
                out.append(dict(grid_id=g["grid_id"], strategy_id=sid, margin=m, top_n=t, stake=s,
                                min_p=p, max_o=o, filters=dict(combo)))
    return out


def brute_backtest(data_dir, version="wm-2023.12"):
    con = duck(data_dir)
    runners = records(con, "WITH " + UNIFIED + ",\n" + latest_score(version) + """
        SELECT u.win_market_id, u.selection_id, u.event_date, u.track_name_norm AS track,
               u.state_code, u.distance, u.racing_type, u.race_type, u.win_odds,
               COALESCE(upper(trim(u.win_result)) = 'WINNER', false)::INTEGER AS won, sc.p
        FROM u JOIN sc USING (win_market_id, selection_id)
        WHERE sc.p IS NOT NULL AND u.win_odds IS NOT NULL""")
    grids = records(con, "SELECT * FROM strategy_grids")
    bets = []
    for s in brute_grid(grids):
        cands = {}
        for r in runners:
            if s["min_p"] is not None and not r["p"] >= s["min_p"]:
                continue
            if s["max_o"] is not None and not r["win_odds"] <= s["max_o"]:
                continue
            ok = True
            for k, v in s["filters"].items():
                if k not in FILTER_COLUMNS:
                    continue
                val = r[k]
                if k == "distance":
                    ok = ok and val is not None and val == float(v)
                else:
                    ok = ok and val == str(v)
            if not ok:
                continue
            edge = r["win_odds"] - (1.0 / r["p"]) / s["margin"]
            if edge > 0:
                cands.setdefault(r["win_market_id"], []).append((edge, r))
        for market, items in cands.items():
            items.sort(key=lambda x: (-x[0], x[1]["selection_id"]))
            for edge, r in items[: s["top_n"]]:
                profit = s["stake"] * (r["win_odds"] - 1) if r["won"] == 1 else -s["stake"]
                bets.append((s["grid_id"], s["strategy_id"], market, int(r["selection_id"]),
                             r["event_date"],
                             r["track"], r["p"], r["win_odds"], edge, int(r["won"]), s["stake"], profit))
    return bets


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_backtest_matches_brute_force(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = [tuple(r) for r in pb.strategy_backtest(spark, data_dir).collect()]
    problem = diff(got, brute_backtest(data_dir), 1e-9)
    assert problem is None, problem


def test_grid_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = sorted((r["grid_id"], r["strategy_id"]) for r in pb.strategy_grid(spark, data_dir).collect())
    grids = records(duck(data_dir), "SELECT * FROM strategy_grids")
    assert got == sorted((s["grid_id"], s["strategy_id"]) for s in brute_grid(grids))


def test_metrics_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    metrics = {(r["grid_id"], r["strategy_id"]): r for r in pb.backtest_metrics(spark, data_dir).collect()}
    strategies = pb.strategy_grid(spark, data_dir).count()
    assert len(metrics) == strategies
    by_track = pb.backtest_by_track(spark, data_dir).groupBy("grid_id", "strategy_id").agg(
        F.sum("profit").alias("p"), F.sum("bets").alias("b")).collect()
    for r in by_track:
        m = metrics[(r["grid_id"], r["strategy_id"])]
        assert m["total_profit"] == pytest.approx(r["p"])
        assert m["bets"] == r["b"]
    for m in metrics.values():
        if m["bets"] == 0:
            assert (m["wins"], m["hit_rate"], m["total_profit"], m["pot_pct"]) == (0, 0.0, 0.0, 0.0)


def test_top_n_is_respected(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    bets = pb.strategy_backtest(spark, data_dir)
    grid = pb.strategy_grid(spark, data_dir).select("grid_id", "strategy_id", "top_n")
    over = (bets.groupBy("grid_id", "strategy_id", "win_market_id").count()
            .join(grid, ["grid_id", "strategy_id"]).filter(F.col("count") > F.col("top_n")).count())
    assert over == 0


def test_roi_and_significance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    roi = pb.strategy_roi(spark, data_dir).collect()
    for r in roi:
        if r["total_staked"] == 0:
            assert r["roi_pct"] is None
        if r["bets"] == 0:
            assert r["p_value"] == 1.0 and r["ci_low"] is None
        else:
            eps = 1e-12
            assert -eps <= r["ci_low"] <= r["hit_rate"] + eps
            assert r["hit_rate"] - eps <= r["ci_high"] <= 1.0 + eps
    sig = pb.significant_strategies(spark, data_dir).collect()
    alpha = 0.01 / len(roi) if len(roi) > 1 else 0.01
    assert all(r["bets"] >= 100 and r["p_value"] < alpha for r in sig)


def test_playbook_summary_matches_its_parts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    row = pb.playbook(spark, data_dir).first()
    exp = pb.experience_table(spark, data_dir)
    agg = exp.agg(F.count(F.lit(1)).alias("n"), F.sum("profit").alias("p"), F.sum("stake").alias("s")).first()
    assert row["total_bets"] == agg["n"]
    assert row["total_profit"] == pytest.approx(agg["p"])
    assert row["total_staked"] == pytest.approx(agg["s"])
    assert row["n_strategies"] == pb.strategy_grid(spark, data_dir).count()


def test_experience_ids_are_stable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    exp = pb.experience_table(spark, data_dir)
    assert exp.count() == exp.select("grid_id", "experience_id").distinct().count()
    row = exp.first()
    import hashlib
    text = "|".join([row["strategy_id"], row["race_id"], row["runner_id"], "bet"])
    assert row["experience_id"] == hashlib.sha1(text.encode()).hexdigest()[:20]
    assert json.loads(row["params"])["top_n"] >= 1


def made_up_runners(spark):
    """Twelve invented runners of three races."""
    rows = [(f"1.{r}", s, "2025-01-01", "oak", "VIC", 1200.0, "Thoroughbred", "Flat", 2.0 + s + r, int(s == r), 0.05 * (1 + (s * 7 + r) % 9))
            for r in range(3) for s in range(4)]
    return spark.createDataFrame(rows, "win_market_id string, selection_id long, event_date string, track string, state_code string, "
                                       "distance double, racing_type string, race_type string, win_odds double, won_flag int, model_prob double")


def test_more_than_a_hundred_thousand_strategies(spark):
    margins, tops, stakes = [0.5 + i / 50 for i in range(100)], [1, 2, None], [1.0 + i for i in range(60)]
    bounds, caps = [None, 0.1, 0.2], [None, 4.5]
    grids = spark.createDataFrame([("g", margins, tops, stakes, bounds, caps, '{"track": ["oak", "elm"]}', "v1")], (
        "grid_id string, margins array<double>, top_ns array<int>, stakes array<double>, min_model_probs array<double>, "
        "max_win_odds array<double>, filters string, version string"))
    strategies = bt.strategy_grid(grids)
    assert strategies.count() == 100 * 3 * 60 * 3 * 2 * 2
    runners = made_up_runners(spark)
    bets = bt.backtest(runners, strategies).join(strategies.select("strategy_id", "margin", "top_n", "min_model_prob", "max_win_odds", "filters"),
                                                 "strategy_id")
    got = {tuple(r[:5]): (r["n"], r["runners"]) for r in bets.groupBy("margin", "top_n", "min_model_prob", "max_win_odds", "filters").agg(
        F.count(F.lit(1)).alias("n"), F.sum("selection_id").alias("runners")).collect()}
    want, few = {}, [(r.win_market_id, r.selection_id, r.win_odds, r.model_prob) for r in runners.collect()]
    for margin, top, bound, cap in itertools.product(margins, tops, bounds, caps):
        chosen = []
        for market in ("1.0", "1.1", "1.2"):
            fits = sorted((-(o - 1 / p / margin), s) for m, s, o, p in few if m == market and o - 1 / p / margin > 0
                          and (bound is None or p >= bound) and (cap is None or o <= cap))
            chosen += [s for _, s in fits[:top]]
        if chosen:
            want[margin, top, bound, cap, '{"track":"oak"}'] = (60 * len(chosen), 60 * sum(chosen))
    assert got == want


def test_an_empty_grid_bets_on_nothing(spark, data_root):
    strategies = pb.strategy_grid(spark, os.path.join(data_root, "sf0.001")).where("false")
    assert bt.backtest(made_up_runners(spark), strategies).count() == 0


def test_drawdown_follows_the_balance(spark):
    days = {"a": [2, -3, 1, -2], "b": [-1, -1, 0, -1], "c": [1, 1], "d": [0, 5, -1, -1, -1, 9, -4]}
    bets = [("g", s, f"2025-01-{10 + i}", part) for s, results in days.items() for i, r in enumerate(results) for part in (r + 4.0, -4.0)]
    balances = bt.daily_balances(spark.createDataFrame(bets, "grid_id string, strategy_id string, event_date string, profit double"))
    want = []
    for s, results in days.items():
        total = [0, *itertools.accumulate(results)]
        runs = [len(x) for x in "".join("-" if r < 0 else " " for r in results).split()]
        want.append(("g", s, len(results), total[-1], max(total), max(max(total[:i + 1]) - b for i, b in enumerate(total)), max(runs, default=0)))
    assert sorted(map(tuple, bt.strategy_drawdown(balances).collect())) == want
    assert want[0][3:] == (-2, 2, 4, 1)


def test_drawdown_ends_at_the_total_profit(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    total = {(r.grid_id, r.strategy_id): r.total_profit for r in pb.backtest_metrics(spark, data_dir).collect() if r.bets}
    got = {(r.grid_id, r.strategy_id): r.final_balance for r in pb.strategy_drawdown(spark, data_dir).collect()}
    assert got == {k: pytest.approx(v, abs=1e-6) for k, v in total.items()}


def test_a_day_of_bets_takes_one_file_however_many_tasks_hold_it(spark, scratch):
    days = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int"))
    pb.write_bets(spark.range(0, 240, 1, 8).select("id", days.alias("event_date")), scratch + "/bets")
    assert spark.read.parquet(scratch + "/bets").count() == 240
    assert [len(list(day.glob("*.parquet"))) for day in pathlib.Path(scratch, "bets").glob("event_date=*")] == [1, 1, 1]
