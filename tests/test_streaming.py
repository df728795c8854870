"""Streams split into many micro-batches, restarted midway, equal their batch twins."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff
from paddock.plans import daily, history
from paddock.sources.tables import MARKET_HISTORY, read_table
from paddock.streaming import append, odds, records


def split_files(src: str, dst: str, order: str, parts: int) -> None:
    """Write a table as ``parts`` files in ``order`` so a stream sees arrivals in turn."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dst, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), os.path.join(dst, f"part-{i // step:04d}.parquet"))


def test_odds_stream_equals_batch_twin_across_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    src = os.path.join(scratch, "polls")
    split_files(os.path.join(data_dir, "book_snapshots.parquet"), src, "received_at", 12)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # The first run is stopped after all its files but continues from the checkpoint with a thirteenth.
    q = odds.start_latest_odds_stream(spark, src, out, ckpt, 1, available_now=False, merge_every=2)
    q.processAllAvailable()
    q.stop()
    first = {tuple(r) for r in odds.read_latest_odds(spark, out).collect()}
    pq.write_table(pq.read_table(os.path.join(src, "part-0000.parquet")), os.path.join(src, "again.parquet"))
    odds.start_latest_odds_stream(spark, src, out, ckpt, 1, merge_every=2).awaitTermination()
    got = odds.read_latest_odds(spark, out).collect()
    assert {tuple(r) for r in got} == first and len(got) == len(first)
    # Rounds of two batches ran many times, yet leave three folders of each kind.
    assert len(list(Path(out).glob("recent/*/place=*"))) <= 6 and len(list(Path(out).glob("open/*"))) == 3
    polls = sorted(spark.read.parquet(src).select("market_id", "fetched_at", "received_at").distinct().collect(),
                   key=lambda r: r["received_at"])
    newest, late = polls[0]["fetched_at"], set()
    for p in polls:
        if (newest - p["fetched_at"]).total_seconds() > 600:
            late.add((p["market_id"], p["fetched_at"].date()))
        newest = max(newest, p["fetched_at"])
    twin = odds.latest_by_day(read_table(spark, data_dir, "book_snapshots")).collect()
    # Late polls may be dropped; the rows of all other markets must agree.
    kept = [[tuple(r) for r in rows if (r["market_id"], r["day"]) not in late] for rows in (got, twin)]
    assert kept[1] and diff(*kept) is None, diff(*kept)


def made_up_odds(spark, day, minute, snapshot):
    """Emitted odds of one runner, made up for the tests."""
    return spark.sql(f"""SELECT DATE '{day}' day, '1.1' market_id, 7L selection_id,
        TIMESTAMP '{day} 10:{minute:02}:00' fetched_at, {snapshot}L snapshot_id, {snapshot}D win_odds,
        'ACTIVE' runner_status, 'OPEN' market_status""")


def test_merged_odds_keep_every_day_and_survive_repeats(spark, scratch):
    days = [f"2024-03-{d:02}" for d in range(1, 10)]
    for batch, day in enumerate(days):
        for _ in range(2):  # each batch is repeated, also those that end a round
            odds.store_batch(spark, made_up_odds(spark, day, batch, batch), scratch, batch, merge_every=2)
        got = sorted((str(r["day"]), r["snapshot_id"]) for r in odds.read_latest_odds(spark, scratch).collect())
        assert got == [(d, i) for i, d in enumerate(days[:batch + 1])]
    # A late row reaches a day that was merged long ago.
    odds.store_batch(spark, made_up_odds(spark, days[0], 59, 99), scratch, 9, merge_every=2)
    got = {str(r["day"]): r["snapshot_id"] for r in odds.read_latest_odds(spark, scratch).collect()}
    assert got == {**{d: i for i, d in enumerate(days)}, days[0]: 99}


def brute_records(rows):
    """Horse records from current runner rows, one start at a time."""
    starts = {}
    for r in rows:
        price = r["win_bsp"]
        if r["horse_name_norm"] and price is not None and price > 1:
            won = (r["win_result"] or "").strip().upper() == "WINNER"
            starts.setdefault(r["horse_name_norm"], []).append((r["event_date"], won, won or price < 5, price))
    out = []
    for name, runs in starts.items():
        runs.sort()
        since = 1
        for before, after in zip(runs, runs[1:]):
            since = 1 if (after[0] - before[0]).days >= 90 else since + 1
        out.append((name, len(runs), sum(r[1] for r in runs), sum(r[2] for r in runs),
                    sum(r[3] for r in runs) / len(runs), runs[-1][0], since))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_horse_records_stay_current_in_any_order(spark, data_root, scratch, dataset):
    data_dir = os.path.join(data_root, dataset)
    src, store, ckpt = (os.path.join(scratch, x) for x in ("results", "store", "ckpt"))
    split_files(os.path.join(data_dir, "market_history.parquet"), src, "selection_name", 4)
    q = records.start_horse_record_stream(spark, src, store, ckpt, 1, available_now=False)
    q.processAllAvailable()
    q.stop()
    pq.write_table(pq.read_table(os.path.join(src, "part-0001.parquet")), os.path.join(src, "again.parquet"))
    records.start_horse_record_stream(spark, src, store, ckpt).awaitTermination()
    got = [tuple(r) for r in records.read_horse_records(spark, store).collect()]
    want = brute_records(history.unify_history(spark, data_dir).collect())
    assert want and diff(got, want) is None, diff(got, want)


def test_a_corrected_result_counts_only_in_its_current_form(spark, scratch):
    # Made up for the test: three runs, then the last one moves to another day and the second loses its price.
    def results(rows):
        return spark.createDataFrame(
            [(f"1.{m}", 5, "Old Bay", day, price, result, f"{at}") for m, day, price, result, at in rows],
            "win_market_id string, selection_id long, selection_name string, day string, win_bsp double, "
            "win_result string, source_file string").selectExpr(
            "*", "to_date(day) local_meeting_date", "to_timestamp(day) market_start_time",
            "timestamp_seconds(int(source_file)) ingested_at")
    def deliver(rows, batch):
        df = results(rows)
        full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in MARKET_HISTORY])
        records.update_records(spark, full, scratch, batch)
        return [tuple(r)[1:4] + tuple(r)[6:] for r in records.read_horse_records(spark, scratch).collect()]
    assert deliver([(1, "2024-01-01", 4.0, "LOSER", 1), (2, "2024-01-15", 9.0, "LOSER", 1),
                    (3, "2024-06-01", 9.0, "WINNER", 1)], 0) == [(3, 1, 2, 1)]
    assert deliver([(3, "2024-02-01", 9.0, "LOSER", 2)], 1) == [(3, 0, 1, 3)]
    assert deliver([(2, "2024-01-15", None, "REMOVED", 2)], 2) == [(2, 0, 1, 2)]
    assert deliver([(1, "2024-01-01", None, "REMOVED", 2), (3, "2024-02-01", None, "REMOVED", 3)], 3) == []


def test_append_stream_equals_unified_history(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    src = os.path.join(scratch, "market")
    split_files(os.path.join(data_dir, "market_history.parquet"), src, "ingested_at", 6)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    q = append.start_append_stream(spark, src, table, ckpt, max_files_per_trigger=2, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = append.start_append_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = [tuple(r) for r in append.read_runner_table(spark, table).collect()]
    want = [tuple(r) for r in history.unify_history(spark, data_dir).select(*append.COLUMNS).collect()]
    assert diff(got, want) is None, diff(got, want)


def test_append_day_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    once = daily.append_day(spark, data_dir)
    assert once.count() == once.select("runner_id").distinct().count()
    mh = spark.read.parquet(os.path.join(data_dir, "market_history.parquet"))
    from paddock.sources.tables import read_table
    from paddock.operators import upsert
    mh = read_table(spark, data_dir, "market_history")
    d = daily.latest_day(mh)
    batch = daily.day_batch(mh, d)
    first = upsert.upsert(daily.stored_before(mh, d), batch, daily.RUNNER_KEY, daily.ORDER)
    twice = upsert.upsert(first, batch, daily.RUNNER_KEY, daily.ORDER)
    assert diff([tuple(r) for r in first.collect()], [tuple(r) for r in twice.collect()]) is None
    kept = upsert.upsert(daily.stored_before(mh, d), batch, daily.RUNNER_KEY, daily.ORDER, keep="existing")
    assert kept.count() == first.count()


def test_store_rerun_leaves_tables_unchanged(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    from paddock.sources.tables import read_table
    mh = read_table(spark, data_dir, "market_history")
    root = os.path.join(scratch, "store")
    report = {r["table_name"]: r for r in daily.append_day_to_store(spark, mh, root).collect()}
    assert report["runners"]["inserted"] > 0
    again = {r["table_name"]: r for r in daily.append_day_to_store(spark, mh, root).collect()}
    assert all(r["inserted"] == 0 and r["updated"] == 0 for r in again.values())


def test_a_merge_stopped_halfway_loses_no_row(spark, data_root, scratch, monkeypatch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/market_history.parquet")
    first, second = rows.where("selection_id % 2 = 0"), rows.where("selection_id % 2 = 1")
    table, whole = f"{scratch}/table", f"{scratch}/whole"
    append.merge_batch(spark, rows, whole)
    append.merge_batch(spark, first, table)
    with monkeypatch.context() as m:
        m.setattr(append, "_replace_months", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            append.merge_batch(spark, second, table)
    append.merge_batch(spark, second, table)
    stored, expected = (append.read_runner_table(spark, x) for x in (table, whole))
    assert stored.count() == expected.count() and stored.exceptAll(expected).count() == 0


def test_an_unreadable_table_fails_the_batch(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/market_history.parquet").limit(5)
    (Path(scratch) / "table").mkdir()
    (Path(scratch) / "table" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        append.merge_batch(spark, rows, f"{scratch}/table")
