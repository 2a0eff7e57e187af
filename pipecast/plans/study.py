"""Jobs over the weekly snapshot file: rollup, labels, stage-rule scores,
revenue backtest, classification metrics and pipeline reports.

The chain is trimmed lines -> opportunity snapshots -> annotated history
(outcome and targets) -> labelled open rows -> scores and backtests. Every job
here is a lazy plan over ``snapshot_lines``; the ones whose result is a table of
record also write it under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.config import BacktestConfig
from pipecast.operators import backtest as bt
from pipecast.operators import metrics, reports
from pipecast.operators import snapshots as snap
from pipecast.session import new_work_path
from pipecast.sources import read_price_list, read_snapshots, table_path, write_table


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "snapshot_lines"))


def trimmed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.trim_repeated_closes(snapshot_lines(spark, data_dir))


def rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.rollup_snapshots(trimmed_lines(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.labelled_open_rows(snap.annotate_history(rollup(spark, data_dir)))


def _won(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.won_ledger(rollup(spark, data_dir))


# ---------------------------------------------------------------- snapshots


def trim_repeated_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop weekly repeats of closed lines; writes the trimmed file with all columns."""
    kept = write_table(trimmed_lines(spark, data_dir), new_work_path(spark, "trimmed_snapshot_lines"))
    return kept.select("row_label")


def opportunity_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per opportunity snapshot with total volume and its product mix."""
    return rollup(spark, data_dir)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product in each opportunity snapshot."""
    return snap.product_mix(trimmed_lines(spark, data_dir))


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won if any snapshot is Won, else Lost if any is Lost, else Open."""
    return snap.outcome_labels(rollup(spark, data_dir))


def snapshot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets and days-to-close targets per (opportunity, upload date, status)."""
    return snap.snapshot_targets(snap.annotate_history(rollup(spark, data_dir)))


def labelled_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: open snapshots of deals that closed, with label and targets."""
    return labelled(spark, data_dir)


def won_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Won snapshot with its volume."""
    return _won(spark, data_dir)


# ---------------------------------------------------------------- stage rule and backtest


def stage_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-rule probability, class and default days for every labelled row."""
    return bt.stage_rule_scores(labelled(spark, data_dir))


def cohort_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue rows of the opportunities labelled at each upload date."""
    return bt.cohort_actuals(labelled(spark, data_dir), _won(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly guessed and actual revenue per upload date."""
    return bt.stage_rule_monthly(labelled(spark, data_dir), _won(spark, data_dir))


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal-quarter guessed and actual revenue per upload date, empty quarters included."""
    monthly = bt.stage_rule_monthly(labelled(spark, data_dir), _won(spark, data_dir))
    return bt.revenue_by_quarter(monthly, ["guessed"], BacktestConfig())


def stage_rule_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.stage_rule_backtest(labelled(spark, data_dir), _won(spark, data_dir))


def stage_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload date, monthly and quarterly MAE of the stage-weighted forecast;
    the error series is written as a result table."""
    return write_table(stage_rule_backtest_errors(spark, data_dir), new_work_path(spark, "stage_rule_backtest"))


def stage_rule_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly and quarterly error of the stage rule over all upload dates."""
    return bt.backtest_summary(stage_rule_backtest_errors(spark, data_dir))


def closing_days_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far expected days miss the study target and the true days to close."""
    return bt.closing_days_mae(labelled(spark, data_dir))


# ---------------------------------------------------------------- classification metrics


def stage_rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(stage_rule_scores(spark, data_dir))


def stage_rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(stage_rule_confusion_matrix(spark, data_dir))


def stage_rule_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(stage_rule_scores(spark, data_dir))


def stage_rule_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(stage_rule_scores(spark, data_dir))


def empirical_stage_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.empirical_stage_win_rates(stage_rule_scores(spark, data_dir))


# ---------------------------------------------------------------- reports


def stage_rule_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-weighted monthly revenue outlook from the deals open at the latest upload."""
    return reports.stage_rule_revenue_outlook(rollup(spark, data_dir))


def open_value_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_value_by_week(rollup(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_counts(trimmed_lines(spark, data_dir))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot_profile(snapshot_lines(spark, data_dir).drop("row_label"))


def list_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = read_price_list(spark, table_path(data_dir, "price_list"))
    return reports.list_price_lines(snapshot_lines(spark, data_dir), prices)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"annotations", "F"}]
