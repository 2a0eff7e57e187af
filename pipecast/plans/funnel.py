"""Jobs over the stage-change log: tiers, weekly snapshots, transitions,
absorbing-chain win probabilities and weekly stage entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast import config
from pipecast.operators import funnel, revenue_range
from pipecast.session import new_work_path
from pipecast.sources import read_stage_events, read_tier_rules, table_path, write_table


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stage_events(spark, table_path(data_dir, "stage_events"))


def tier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tier_rules(spark, table_path(data_dir, "tier_rules"))


def segment_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment tier of every opportunity from its first owner, industry and region."""
    attrs = funnel.opportunity_attributes(funnel.distinct_events(stage_events(spark, data_dir)))
    return funnel.segment_tiers(attrs, tier_rules(spark, data_dir))


def weekly_stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly snapshots (Thursdays, before 2022-01-01) expanded from the stage log."""
    return funnel.weekly_stage_snapshots(stage_events(spark, data_dir))


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open-stage transition probabilities per segment tier."""
    return funnel.stage_transition_matrix(weekly_stage_snapshots(spark, data_dir), segment_tiers(spark, data_dir))


def stage_win_probability_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probability and expected weeks to closing per tier and open stage."""
    return funnel.stage_win_probability_markov(stage_transition_matrix(spark, data_dir))


def stage_entries_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities entering each stage per calendar week."""
    return funnel.stage_entries_by_week(funnel.stage_entries(stage_events(spark, data_dir)))


def stage_dwell_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed weeks spent in each open stage per segment tier (pipeline velocity)."""
    return funnel.stage_dwell_weeks(weekly_stage_snapshots(spark, data_dir), segment_tiers(spark, data_dir))


def weekly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly snapshots with the value of each deal."""
    return funnel.weekly_values(stage_events(spark, data_dir), weekly_stage_snapshots(spark, data_dir))


def open_value_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's change in open deal value: new, reopened, revalued, won and lost deals."""
    return funnel.open_value_waterfall(weekly_values(spark, data_dir))


def open_deal_revenue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely range of the revenue won from today's open deals within 4, 13 and 26 weeks."""
    tiers = segment_tiers(spark, data_dir).select("opportunity_name", "tier")
    valued = write_table(weekly_values(spark, data_dir), new_work_path(spark, "weekly_values"))
    latest = valued.agg(F.max("snapshot_date")).scalar()
    deals = valued.where((F.col("snapshot_date") == latest) & ~F.col("stage").isin(*config.CLOSED_STAGES))
    horizons = (4, 13, 26)
    chances = revenue_range.win_chances(funnel.stage_transition_matrix(valued, tiers), horizons)
    return revenue_range.revenue_range(deals.join(tiers, "opportunity_name", "left"), chances, horizons)
