"""Jobs over the raw CRM export: stage correction, pseudonyms, typing,
duplicate reports, first closes, the full cleaning job, and the stage-rule
backtest and training rows computed straight from the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.config import BacktestConfig
from pipecast.operators import backtest as bt
from pipecast.operators import cleaning
from pipecast.operators import snapshots as snap
from pipecast.plans.funnel import weekly_stage_snapshots
from pipecast.session import new_work_path
from pipecast.sources import read_export_lines, read_export_stages, table_path, write_table


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(data_dir, "movement_lines"))


def export_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_stages(spark, table_path(data_dir, "movement_stages"))


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.attach_corrected_stages(export_lines(spark, data_dir), export_stages(spark, data_dir))


def stage_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw stage label with its canonical stage, known flag and row count."""
    return cleaning.stage_alias_report(export_stages(spark, data_dir))


def stage_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal weeks where the export's stage file and the stage-change log disagree."""
    return cleaning.stage_source_conflicts(export_stages(spark, data_dir), weekly_stage_snapshots(spark, data_dir))


def attach_corrected_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export line with its corrected stage from the stage file."""
    return _attached(spark, data_dir).select("line_id", "raw_stage", "stage")


def pseudonym_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neutral names for industry, region, campaign, owner and product values."""
    return cleaning.pseudonym_map(_attached(spark, data_dir))


def typed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dates and decimals per line; lines failing validation go to a quarantine table."""
    typed = write_table(
        cleaning.typed_export_lines(export_lines(spark, data_dir)), new_work_path(spark, "typed_export_lines")
    )
    lines = export_lines(spark, data_dir)
    invalid = typed.filter(~F.col("is_valid")).select("line_id")
    write_table(lines.join(invalid, "line_id", "left_semi"), new_work_path(spark, "export_quarantine"))
    return typed


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_line_report(export_lines(spark, data_dir))


def first_close_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_close_lines(_attached(spark, data_dir))


def never_opened_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.never_opened_opportunities(_attached(spark, data_dir))


def cleaned_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, write the cleaned lines with a leading row label and the
    count of unparsable values, and return the written table."""
    lines, stages = export_lines(spark, data_dir), export_stages(spark, data_dir)
    base = new_work_path(spark, "clean_crm_export")
    write_table(cleaning.parse_failures(lines), f"{base}/parse_failures")
    typed = write_table(cleaning.typed_clean_rows(lines, stages), f"{base}/typed_lines")
    names = write_table(cleaning.pseudonym_map(typed), f"{base}/pseudonym_map")
    clean = cleaning.named_clean_rows(typed, names)
    labelled = cleaning.with_row_label(clean, cleaning.stage_rows_bound(stages))
    return write_table(labelled, f"{base}/snapshot_lines")


def clean_crm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, pseudonymised snapshot lines with one close per product and the previous stage."""
    return cleaned_export_table(spark, data_dir).drop("row_label")


def _export_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled rows and won ledger of the cleaned export.

    Both come from one written table. The lines are shuffled once for it: the rollup and the
    history of each opportunity find its lines together.
    """
    lines = cleaning.by_opportunity(cleaned_export_table(spark, data_dir), "opportunity_name")
    history = snap.annotate_history(snap.rollup_snapshots(lines, with_product_counts=False))
    history = write_table(history, new_work_path(spark, "export_history"))
    return snap.labelled_open_rows(history), snap.won_ledger(history)


def export_stage_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-rule backtest computed from the raw export (cleaned lines, no trimming)."""
    labelled, won = _export_labelled(spark, data_dir)
    errors = bt.stage_rule_backtest(labelled, won, BacktestConfig())
    return write_table(errors, new_work_path(spark, "export_stage_rule_backtest"))


def export_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows of the export dataset, written as a training table."""
    labelled, _ = _export_labelled(spark, data_dir)
    return write_table(labelled, new_work_path(spark, "export_training_rows"))
