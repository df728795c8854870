"""Jobs checked against plain Python over their inputs, or on rows made up for the test."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from compare import diff
from paddock.functions import text
from paddock.operators import quality, serving
from paddock.plans import backtest, history, scores
from paddock.sources import tips
from paddock.sources.tables import RANK_TIPS, read_table

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def experiences(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bets") / "experiences")
    backtest.experience_table(spark, small).write.parquet(path)
    return spark.read.parquet(path)


def grouped(rows, key):
    out = {}
    for r in rows:
        k = key(r)
        if None not in k:
            out.setdefault(k, []).append(r)
    return out


def test_selections_carry_the_insight_of_their_track(spark, small):
    picked = {r["position"]: r for r in scores.selections(spark, small).collect()}
    insight = {r["track"]: r for r in backtest.track_insights(spark, small).collect()}
    got = scores.selections_track_context(spark, small).collect()
    assert {r["position"] for r in got} == set(picked) and len(got) == len(picked)
    for r in got:
        known = insight.get(" ".join("".join(c for c in r["track"].lower() if c.isalnum() or c in "_ ").split()))
        assert r["selection_id"] == picked[r["position"]]["selection_id"]
        assert (r["track_bets"], r["track_pot_pct"]) == ((known["bets"], pytest.approx(known["pot_pct"])) if known
                                                         else (None, None))


def test_a_day_view_equals_that_day_of_the_whole(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    whole = scores.model_free_score(spark, data_dir).collect()
    days = sorted({r["event_date"] for r in whole if r["event_date"]})
    for start, end in ((days[0], days[0]), (days[1], days[-2]), (days[-1], None)):
        got = scores.model_free_score(spark, data_dir, start=str(start), end=end and str(end)).collect()
        want = [r for r in whole if r["event_date"] and start <= r["event_date"] <= (end or days[-1])]
        assert sorted(map(str, got)) == sorted(map(str, want)) and got


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_quartiles_stay_near_their_rank(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    rows = quality.imputation_input(read_table(spark, data_dir, "market_history")).collect()
    got = {r["column_name"]: r for r in history.approx_global_medians(spark, data_dir).collect()}
    assert set(got) == set(quality.IMPUTED_COLUMNS)
    for name, r in got.items():
        values = [x[name] for x in rows if x[name] is not None]
        assert r["n"] == len(values)
        for q in (25, 50, 75):
            v = r[f"q{q}"]
            low, high = sum(x < v for x in values), sum(x <= v for x in values)
            assert v in values and low - 1 - len(values) / 100 <= q / 100 * len(values) <= high + 1 + len(values) / 100


def test_bracketed_medians_are_exact(spark):
    # Long enough that the percentiles that bracket the medians are only approximate.
    rows = spark.range(200_001).select(
        ((F.col("id") * 7919) % 200_001).cast("double").alias("spread"), (F.col("id") % 2).alias("two"),
        F.when(F.col("id") < 4, -F.col("id")).alias("few"), F.lit(None).cast("double").alias("none"))
    got = {r[0]: r[1] for r in quality.exact_medians(rows, rows.columns).collect()}
    assert got == {"spread": 100_000.0, "two": 0.0, "few": -1.5}


def test_rank_tips_are_typed_and_collapse(spark):
    row = ("3/2/2024", " Ararat ", "R1", 1, " 1.2300", "45.0", 7, " Made Up ", 2, " WINNER ", float("nan"), "x", 1.5, "f")
    rows = [row, row, ("31/2/2024", *row[1:5], "4.5", *row[6:])]
    got = {r["event_date"]: r for r in tips.canonical_rank_tips(spark.createDataFrame(rows, RANK_TIPS)).collect()}
    assert set(got) == {dt.date(2024, 2, 3), None}
    r = got[dt.date(2024, 2, 3)]
    assert (r["track_name"], r["market_id"], r["selection_id"], r["horse_name"], r["model_rank"], r["win_result"],
            r["win_bsp"], r["place_bsp"]) == ("Ararat", "1.23", 45, "Made Up", 2, "WINNER", None, 1.5)
    assert got[None]["selection_id"] is None


@pytest.mark.parametrize("dataset", DATASETS)
def test_rejoined_star_schema_equals_the_landed_runners(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    landed = {r["runner_id"]: r for r in history.unify_history(spark, data_dir).collect() if r["event_date"]}
    got = history.load_star_schema(spark, data_dir).collect()
    assert len(got) == len(landed)
    for r in got:
        own = landed[r["runner_id"]]
        for c in ("race_id", "event_date", "selection_id", "selection_name", "win_odds", "win_result"):
            assert r[c] == own[c], c


def test_paper_trades_without_a_result_stay_open(spark):
    # Made-up bets and results.
    bets = spark.sql("SELECT DATE '2024-01-01' event_date, '1.1' market_id, id selection_id, 3D win_odds FROM range(5)")
    results = spark.createDataFrame([("1.1", 0, " winner", 2.5), ("1.1", 1, "REMOVED", float("nan")),
                                     ("1.1", 2, "PLACED", 3.0), ("1.1", 3, None, 4.0)],
                                    "win_market_id string, selection_id long, win_result string, win_bsp double")
    got = {r["selection_id"]: tuple(r)[4:] for r in serving.settle_selections(bets, results).collect()}
    assert got == {0: ("WINNER", 2.0, 2.5, True), 1: ("REMOVED", 0.0, None, None), 2: ("PLACED", -1.0, 3.0, False),
                   3: (None, None, 4.0, False), 4: (None, None, None, None)}
