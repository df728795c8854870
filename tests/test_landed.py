"""The landed runner table: what it holds, when it is made anew, and which months a job reads."""
import os
import shutil

from pyspark.sql import functions as F

from paddock.operators import history
from paddock.plans import scores
from paddock.sources import landed
from paddock.sources.tables import read_table


def test_holds_the_current_rows_and_their_months(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = landed.current_history(spark, folder)
    raw = history.unify_history(read_table(spark, folder, "market_history"))
    assert history.unify_history(rows).exceptAll(raw).count() == 0 and rows.count() == raw.count()
    assert rows.where(F.date_format(F.coalesce("local_meeting_date", F.to_date(F.col("market_start_time") + F.expr("interval 10 hours"))),
                                    "yyyy-MM") != F.col("event_month")).count() == 0


def test_unfinished_landings_are_passed_over(spark, data_root, monkeypatch, tmp_path):
    shutil.copy(os.path.join(data_root, "sf0.001", "market_history.parquet"), tmp_path / "market_history.parquet")
    whole = landed.month_manifest
    monkeypatch.setattr(landed, "month_manifest", lambda rows: 1 / 0)
    try:
        landed.current_history(spark, str(tmp_path))
    except ZeroDivisionError:
        pass
    monkeypatch.setattr(landed, "month_manifest", whole)
    assert landed.current_history(spark, str(tmp_path)).count() > 0


def test_a_day_reads_its_month_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    day = scores.latest_scored_day(spark, folder)
    races = scores.day_races(spark, folder)
    assert {str(r.event_date) for r in races.select("event_date").distinct().collect()} == {day}
    month = [f for f in landed.current_history(spark, folder).inputFiles() if f"event_month={day[:7]}" in f]
    rows = history.markets_between(landed.current_history(spark, folder), day, day)
    read = {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}
    assert read and {os.path.basename(f) for f in read} <= {os.path.basename(f) for f in month}
    plan = races._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan


def test_only_runners_with_copies_are_reduced(spark, data_root, monkeypatch, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "market_history").dropDuplicates(history.KEY)
    some = raw.where(F.col("selection_id") % 5 == 0)
    later = some.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 1 day")).withColumn("win_result", F.lit("LATER"))
    raw.unionByName(later).write.parquet(str(tmp_path / "rows"))
    rows, reduced, whole = spark.read.parquet(str(tmp_path / "rows")), [], history.current_rows
    monkeypatch.setattr(history, "current_rows", lambda found, columns: reduced.append(found) or whole(found, columns))
    current = history.all_current_rows(rows)
    assert reduced[0].count() == 2 * some.count() > 0
    expected = whole(rows, None).select(*current.columns)
    assert current.count() == raw.count() and current.exceptAll(expected).count() == 0
    assert current.where("win_result = 'LATER'").count() == some.count()
