"""Ratings and features known before a race, outside signals, and the daily job."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from paddock.operators import  horse, totals
from paddock.plans import backtest, history, horses
from paddock.sources.landed import current_history
from paddock.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_point_in_time_ratings_equal_ratings_of_earlier_races(spark, small):
    rows = horses.point_in_time_horse_ratings(spark, small).collect()
    market = read_table(spark, small, "market_history")
    assert len(rows) == history.unify_history(spark, small).count()
    days = sorted({r["event_date"] for r in rows if r["market_rating"] is not None})
    assert len(days) > 2
    for day in (days[0], days[len(days) // 2], days[-1]):
        earlier = horse.settled_rows(market).where(F.col("event_date") < F.lit(day))
        want = {r["horse_name_norm"]: r for r in horse.horse_ratings(horse.horse_stats(earlier)).collect()}
        for r in (r for r in rows if r["event_date"] == day):
            w = want.get(r["horse_name_norm"])
            for c in ("market_rating", "win_rate", "place_rate", "total_starts", "avg_odds"):
                assert r[c] == (None if w is None else pytest.approx(w[c], abs=1e-9)), (day, c)


def test_current_features_are_complete(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = horses.current_features(spark, odd).collect()
    assert len({(r["win_market_id"], r["selection_id"]) for r in rows}) == len(rows)
    assert len(rows) == history.unify_history(spark, odd).count()
    assert all(v is not None for r in rows for v in r[3:])


def test_tip_features_are_complete(spark, data_root):
    rows = history.tip_features(spark, os.path.join(data_root, "odd")).collect()
    assert rows and all(v is not None for r in rows for v in r)


def test_stored_star_schema_is_whole(spark, data_root, scratch):
    odd, root = os.path.join(data_root, "odd"), os.path.join(scratch, "star")
    first = sorted(history.write_star(spark, odd, root).collect())
    assert all(r["rows"] == r["manifest_rows"] == r["distinct_keys"] > 0 and r["orphans"] == 0 for r in first)
    assert sorted(history.write_star(spark, odd, root).collect()) == first


def test_monthly_stability_adds_up_to_the_metrics(spark, small):
    monthly = backtest.strategy_monthly_stability(spark, small).groupBy("strategy_id").agg(
        F.sum("bets").alias("bets"), F.sum("profit").alias("profit"))
    metrics = {r["strategy_id"]: r for r in backtest.backtest_metrics(spark, small).collect() if r["bets"]}
    rows = monthly.collect()
    assert {r["strategy_id"] for r in rows} == set(metrics)
    for r in rows:
        assert r["bets"] == metrics[r["strategy_id"]]["bets"]
        assert r["profit"] == pytest.approx(metrics[r["strategy_id"]]["total_profit"])


@pytest.mark.parametrize("k", [3, 10 ** 6])
def test_best_and_worst_ratings(spark, small, k):
    rated = [r for r in horses.horse_ratings(spark, small).collect() if r["market_rating"] is not None]
    best = sorted(rated, key=lambda r: (-r["market_rating"], r["horse_name_norm"]))[:k]
    worst = sorted(rated, key=lambda r: (r["market_rating"], r["horse_name_norm"]))[:k]
    want = [(side, i, r["horse_name_norm"], r["market_rating"], r["win_rate"], r["total_starts"])
            for side, rows in (("best", best), ("worst", worst)) for i, r in enumerate(rows, 1)]
    assert sorted(map(tuple, horses.best_worst_ratings(spark, small, k).collect())) == sorted(want)
