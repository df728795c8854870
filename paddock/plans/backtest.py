"""Back-test jobs: strategy grid, bets, metrics and per-track results.

Each job is a function of (spark, data_dir) reading the raw tables below
``data_dir``; parameters have the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import backtest as bt
from paddock.operators import playbook as pbk
from paddock.session import scratch_path
from paddock.sources.landed import current_history
from paddock.sources.tables import read_table

DEFAULT_MODEL_VERSION = "wm-2023.12"


def strategy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per concrete strategy of every grid definition."""
    return bt.strategy_grid(read_table(spark, data_dir, "strategy_grids"))


def strategy_bets(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                  runner_scores: DataFrame | None = None) -> DataFrame:
    """Every bet of every strategy of the grid against the scored runners (by default the stored scores)."""
    mh = current_history(spark, data_dir)
    rs = read_table(spark, data_dir, "runner_scores") if runner_scores is None else runner_scores
    scored = bt.require_values(bt.scored_runners(mh, rs, model_version),
                               bt.value_checks(mh, rs, model_version))
    return bt.backtest(scored, strategy_grid(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy_bets(spark, data_dir).select(*bt.BET_COLUMNS)


def backtest_metrics(spark: SparkSession, data_dir: str,
                     model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Per-strategy summary, strategies without bets included."""
    return bt.backtest_metrics(strategy_bets(spark, data_dir, model_version),
                               strategy_grid(spark, data_dir))


def backtest_by_track(spark: SparkSession, data_dir: str,
                      model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return bt.backtest_by_track(strategy_bets(spark, data_dir, model_version))


def strategy_monthly_stability(spark: SparkSession, data_dir: str,
                               model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Each strategy's back-test month by month, to see whether its edge persists."""
    return bt.monthly_stability(strategy_bets(spark, data_dir, model_version))


def strategy_drawdown(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                      out_dir: str | None = None) -> DataFrame:
    """How deep each strategy's balance fell in its back-test; the daily balances are stored below ``out_dir``."""
    out = out_dir or scratch_path(spark, "balances")
    bt.daily_balances(strategy_bets(spark, data_dir, model_version)).write.mode("overwrite").parquet(out)
    return bt.strategy_drawdown(spark.read.parquet(out))


def write_bets(bets: DataFrame, path: str) -> None:
    """Store bets partitioned by event_date (dynamic overwrite of touched days), each day in few files."""
    (bets.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def experience_table(spark: SparkSession, data_dir: str,
                     model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Every bet as an experience row with ids, parameters and race context."""
    return pbk.experience_table(strategy_bets(spark, data_dir, model_version))


def strategy_roi(spark: SparkSession, data_dir: str,
                 model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return pbk.strategy_roi(backtest_metrics(spark, data_dir, model_version))


def significant_strategies(spark: SparkSession, data_dir: str,
                           model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    return pbk.significant_strategies(strategy_roi(spark, data_dir, model_version))


def track_insights(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                   min_bets: int = 30) -> DataFrame:
    return pbk.track_insights(experience_table(spark, data_dir, model_version), min_bets)


def context_insights(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                     min_bets: int = 30) -> DataFrame:
    return pbk.context_insights(experience_table(spark, data_dir, model_version), min_bets)


def playbook_parts(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                   runner_scores: DataFrame | None = None):
    """Experiences, metrics, ROI, track and context sections of one back-test run.

    The bets are computed once and reused by every section.
    """
    bets = strategy_bets(spark, data_dir, model_version, runner_scores).persist()
    return sections(bets, strategy_grid(spark, data_dir))


def sections(bets: DataFrame, strategies: DataFrame):
    exp = pbk.experience_table(bets)
    metrics = bt.backtest_metrics(bets, strategies)
    roi = pbk.strategy_roi(metrics)
    tracks = pbk.track_insights(exp)
    contexts = pbk.context_insights(exp)
    return exp, metrics, roi, tracks, contexts


def playbook(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Headline figures of the playbook snapshot (one row)."""
    exp, metrics, roi, tracks, contexts = playbook_parts(spark, data_dir, model_version)
    return pbk.global_summary(exp, metrics, roi, tracks, contexts)


def publish_playbook(spark: SparkSession, data_dir: str, history_path: str,
                     model_version: str = DEFAULT_MODEL_VERSION,
                     runner_scores: DataFrame | None = None) -> DataFrame:
    """Build the snapshot, append it to the history and return the kept history."""
    parts = playbook_parts(spark, data_dir, model_version, runner_scores)
    return publish(parts, history_path, {"model_version": model_version, "source": data_dir})


def publish(parts: tuple[DataFrame, ...], history_path: str, about: dict[str, str]) -> DataFrame:
    """Append the snapshot of these sections to the history and return the kept history."""
    exp, metrics, roi, tracks, contexts = parts
    summary = pbk.global_summary(exp, metrics, roi, tracks, contexts)
    pbk.append_snapshot(pbk.playbook_snapshot(summary, roi, tracks, contexts, about), history_path)
    return pbk.playbook_history(exp.sparkSession, history_path)
