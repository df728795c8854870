"""Form documents, tip feeds and order-book polls against plain-Python parsing."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from paddock.plans import history


def _blank(v):
    if v is None:
        return None
    if isinstance(v, str) and v.strip() in ("", "NaN", "nan", "None", "null"):
        return None
    return v


def _num(v):
    v = _blank(v)
    if v is None or isinstance(v, (dict, list)):
        return None
    try:
        x = float(str(v).strip())
    except ValueError:
        return None
    return None if math.isnan(x) else x


def _int(v):
    x = _num(v)
    return int(x) if x is not None and x == math.floor(x) else None


def _text(v):
    v = _blank(v)
    if isinstance(v, dict):
        v = v.get("fullName")
    return None if v is None else str(v).strip() if isinstance(v, str) else str(v)


def test_value_tips_are_typed_and_unique(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    tips = history.canonical_value_tips(spark, data_dir)
    key = ["event_date", "market_id", "selection_id", "source_file"]
    assert tips.count() == tips.select(*key).distinct().count()
    assert tips.filter(F.col("market_id").rlike(r"\.\d*0$")).count() == 0
    raw = duck(data_dir).execute("SELECT count(*) FROM (SELECT DISTINCT event_date, market, selection, source_file FROM value_tips)").fetchone()[0]
    assert tips.count() <= raw


def test_enriched_history_is_one_row_per_runner(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    enriched = history.enriched_history(spark, data_dir)
    runners = history.unify_history(spark, data_dir)
    assert enriched.count() == runners.count()
    assert enriched.select("win_market_id", "selection_id").distinct().count() == runners.count()
    tips = history.canonical_value_tips(spark, data_dir).select(
        F.max(F.abs("value_pct")).alias("m")).first()["m"]
    vals = enriched.select(F.max(F.abs("value_pct")).alias("m")).first()["m"]
    assert vals is None or vals <= tips / 100.0 + 1e-12
