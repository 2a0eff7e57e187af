"""Approximate reports for export and snapshot volumes at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecast.operators import approx
from pipecast.plans.export import export_lines
from pipecast.plans.study import rollup


def approx_distinct_opportunities_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct opportunities and accounts per upload date of the export."""
    return approx.approx_distinct_per_week(export_lines(spark, data_dir))


def approx_volume_quantiles_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deal-size quantiles of opportunity snapshots per stage."""
    return approx.approx_quantiles_by_group(rollup(spark, data_dir), "stage", "volume")


def approx_account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts with the most export lines and their share of all lines."""
    return approx.top_accounts(export_lines(spark, data_dir), k=20)
