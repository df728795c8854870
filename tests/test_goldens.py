"""Hand-computed values for the column functions and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import dates, odds, text
from paddock.operators import horse, market, ranking
from paddock.plans import scores


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_norm_name_keeps_letters_and_drops_punctuation(spark):
    rows = [("café d'or!",), ("  St. Leonard's  Park. ",), ("...",), (None,), ("Port O'Varra",)]
    df = spark.createDataFrame(rows, "x string").select(text.norm_name(F.col("x")).alias("n"))
    assert [r["n"] for r in df.collect()] == ["café dor", "st leonards park", None, None, "port ovarra"]


def test_token_sort(spark):
    assert one(spark, text.token_sort(F.col("x")), value="peamuck  downs abc") == "abc downs peamuck"


def test_ids_and_percentages(spark):
    df = spark.createDataFrame([("1.2000000010", "123.0", "−3.1%"), (" 1.20 ", "12a", "")],
                               "m string, s string, v string")
    got = df.select(text.strip_decimal_zeros(F.col("m")), text.whole_number(F.col("s")),
                    text.parse_percentage(F.col("v"))).collect()
    assert tuple(got[0]) == ("1.200000001", 123, -3.1)
    assert tuple(got[1]) == ("1.2", None, None)


def test_race_number_from_market_name(spark):
    assert one(spark, text.race_no_from_market_name(F.col("x")), value="R5 1200m Hcap") == 5
    assert one(spark, text.race_no_from_market_name(F.col("x")), value="1200m") is None


def test_edges(spark):
    df = spark.createDataFrame([(0.25, 5.0)], "p double, o double")
    r = df.select(odds.edge_odds(F.col("p"), F.col("o"), 1.05).alias("e3"),
                  odds.edge_prob(F.col("p"), F.col("o")).alias("e1"),
                  odds.edge_margin(F.col("p"), odds.implied_prob(F.col("o")), 1.05).alias("e2")).first()
    assert r["e3"] == pytest.approx(1.190476, abs=1e-6)
    assert r["e1"] == pytest.approx(0.05)
    assert r["e2"] == pytest.approx(0.04)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.25,), (0.35,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 1)).collect()] == [0.2, 0.4]


def test_local_date_is_ten_hours_ahead(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 13, 59),), (dt.datetime(2024, 1, 1, 14, 0),)],
                               "t timestamp")
    got = [r[0] for r in df.select(dates.local_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_parse_day_first(spark):
    df = spark.createDataFrame([("8/12/2023",), ("08/02/2024",), ("31/2/2024",), ("x",)], "d string")
    got = [r[0] for r in df.select(dates.parse_day_first(F.col("d"))).collect()]
    assert got == [dt.date(2023, 12, 8), dt.date(2024, 2, 8), None, None]


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (None,)], "x double")
    got = sorted((r["x"], r["pct"]) for r in ranking.average_rank_pct(df, [], "x").collect())
    assert got[0] == (1.0, pytest.approx(1 / 3))
    assert got[1] == (2.0, pytest.approx(5 / 6))


def test_race_relative_percentile_with_null(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0), (1, 1, 2.0), (1, 1, None)],
                               "doc_id long, race_number int, form_score double")
    df = df.withColumn("tab_no", F.lit(1)).withColumn("horse_name", F.lit("x"))
    got = [r["pct_rank"] for r in market.race_relative_ratings(df).orderBy(
        F.col("form_score").asc_nulls_last()).collect()]
    assert got[:3] == [pytest.approx(1 / 3), pytest.approx(5 / 6), pytest.approx(5 / 6)]
    assert got[3] is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "v double")
    got = {r["q"]: r["v"] for r in ranking.exact_quantiles(df, [], "v", [0.25, 0.5, 0.9]).collect()}
    assert got[0.25] == pytest.approx(2.0)
    assert got[0.5] == pytest.approx(3.0)
    assert got[0.9] == pytest.approx(7.6)


def test_spell_trace(spark):
    # Four runs of one made-up horse: first run counts as a spell.
    rows = [("1.1", 7, dt.datetime(2024, 1, 1, 2)), ("1.2", 7, dt.datetime(2024, 1, 15, 2)),
            ("1.3", 7, dt.datetime(2024, 6, 1, 2)), ("1.4", 7, dt.datetime(2024, 6, 20, 2))]
    mh = _market_rows(spark, rows)
    got = [(r["days_since_last_run"], r["spell_index"], r["run_in_prep"])
           for r in horse.spell_features(mh).orderBy("event_date").collect()]
    assert got == [(999, 2, 1), (14, 2, 2), (138, 3, 1), (19, 3, 2)]


def _market_rows(spark, rows):
    from paddock.sources.tables import MARKET_HISTORY
    base = {f.name: None for f in MARKET_HISTORY.fields}
    data = []
    for market_id, sel, start in rows:
        r = dict(base, win_market_id=market_id, selection_id=sel, market_start_time=start,
                 track="Test Park", selection_name="Made Up Horse", racing_type="Flat",
                 race_type="Hcap", win_market_name="R1 1200m", source_file="f.csv",
                 ingested_at=start, win_result="LOSER", win_bsp=5.0)
        data.append(tuple(r[f.name] for f in MARKET_HISTORY.fields))
    return spark.createDataFrame(data, MARKET_HISTORY)


def test_selection_filters_hold_every_selection(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = scores.selections(spark, data_dir, limit=10 ** 6).collect()
    found = scores.selection_filters(spark, data_dir).collect()
    assert [r.track for r in found] == sorted({r.track for r in rows})
    for r in found:
        own = [x for x in rows if x.track == r.track]
        assert r.race_nos == sorted({x.race_no for x in own if x.race_no is not None})
        assert r.months == sorted({f"{x.event_date:%Y-%m}" for x in own if x.event_date})
