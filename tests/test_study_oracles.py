"""Snapshot jobs against their independent SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from pipecast.plans import study, study_sql
from tests.compare import assert_same_rows

CASES = {
    "trim_repeated_closes": study_sql.TRIM_REPEATED_CLOSES_SQL,
    "opportunity_snapshots": study_sql.OPPORTUNITY_SNAPSHOTS_SQL,
    "product_mix": study_sql.PRODUCT_MIX_SQL,
    "outcome_labels": study_sql.OUTCOME_LABELS_SQL,
    "snapshot_targets": study_sql.SNAPSHOT_TARGETS_SQL,
    "labelled_open_rows": study_sql.LABELLED_OPEN_ROWS_SQL,
    "won_ledger": study_sql.WON_LEDGER_SQL,
    "stage_rule_scores": study_sql.STAGE_RULE_SCORES_SQL,
    "cohort_actuals": study_sql.COHORT_ACTUALS_SQL,
    "revenue_by_month": study_sql.REVENUE_BY_MONTH_SQL,
    "revenue_by_quarter": study_sql.REVENUE_BY_QUARTER_SQL,
    "stage_rule_backtest": study_sql.STAGE_RULE_BACKTEST_SQL,
    "stage_rule_backtest_summary": study_sql.STAGE_RULE_BACKTEST_SUMMARY_SQL,
    "closing_days_mae": study_sql.CLOSING_DAYS_MAE_SQL,
    "stage_rule_confusion_matrix": study_sql.STAGE_RULE_CONFUSION_MATRIX_SQL,
    "stage_rule_classification_report": study_sql.STAGE_RULE_CLASSIFICATION_REPORT_SQL,
    "stage_rule_auc": study_sql.STAGE_RULE_AUC_SQL,
    "stage_rule_roc_curve": study_sql.STAGE_RULE_ROC_CURVE_SQL,
    "empirical_stage_win_rates": study_sql.EMPIRICAL_STAGE_WIN_RATES_SQL,
    "stage_rule_revenue_outlook": study_sql.STAGE_RULE_REVENUE_OUTLOOK_SQL,
    "open_value_by_week": study_sql.OPEN_VALUE_BY_WEEK_SQL,
    "stage_counts": study_sql.STAGE_COUNTS_SQL,
    "snapshot_profile": study_sql.SNAPSHOT_PROFILE_SQL,
    "list_price_lines": study_sql.LIST_PRICE_LINES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_independent_sql(spark, sf_dir, odd_dir, name, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = getattr(study, name)(spark, data_dir)
    assert_same_rows(df, data_dir, CASES[name])
