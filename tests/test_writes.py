"""Jobs that store their result: what is read back is what the job returns."""
import os

import pytest
from pyspark.sql import functions as F

from paddock.operators import history as ops
from paddock.plans import history
from paddock.sources.landed import current_history
from paddock.sources.tables import PRICE_VOLUME_COLUMNS


def test_numeric_columns_are_screened(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {r.column_name: r for r in history.numeric_feature_screen(spark, data_dir).collect()}
    rows = [r for r in ops.current_rows(current_history(spark, data_dir), None).withColumn("r", F.upper(F.trim("win_result"))).collect()
            if r.r in ("WINNER", "LOSER") and r.win_bsp is not None]

    def auc(pairs):
        won, lost = ([x for x, w in pairs if w == k] for k in (True, False))
        return sum((a > b) + (a == b) / 2 for a in won for b in lost) / (len(won) * len(lost))
    for name in ("distance", "tab_number", "win_bsp", "win_inplay_min_price_taken"):
        own = [(r[name], r.win_bsp, r.r == "WINNER") for r in rows if r[name] is not None]
        value, price = auc([(v, w) for v, _, w in own]), auc([(-p, w) for _, p, w in own])
        assert (got[name].runners, got[name].auc, got[name].price_auc) == (len(own), pytest.approx(value), pytest.approx(price))
        assert got[name].beats_price == (max(value, 1 - value) - max(price, 1 - price) > 1e-9)
    assert set(PRICE_VOLUME_COLUMNS) < set(got) and not got["selection_id"].selected and got["distance"].selected
