"""Export jobs against their independent SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from pipecast.plans import export, export_sql
from tests.compare import assert_same_rows

CASES = {
    "stage_alias_report": export_sql.STAGE_ALIAS_REPORT_SQL,
    "stage_source_conflicts": export_sql.STAGE_SOURCE_CONFLICTS_SQL,
    "attach_corrected_stages": export_sql.ATTACH_CORRECTED_STAGES_SQL,
    "pseudonym_map": export_sql.PSEUDONYM_MAP_SQL,
    "typed_export_lines": export_sql.TYPED_EXPORT_LINES_SQL,
    "duplicate_line_report": export_sql.DUPLICATE_LINE_REPORT_SQL,
    "first_close_lines": export_sql.FIRST_CLOSE_LINES_SQL,
    "never_opened_opportunities": export_sql.NEVER_OPENED_OPPORTUNITIES_SQL,
    "clean_crm_export": export_sql.CLEAN_CRM_EXPORT_SQL,
    "export_stage_rule_backtest": export_sql.EXPORT_STAGE_RULE_BACKTEST_SQL,
    "export_training_rows": export_sql.EXPORT_TRAINING_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_independent_sql(spark, sf_dir, odd_dir, name, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    df = getattr(export, name)(spark, data_dir)
    assert_same_rows(df, data_dir, CASES[name])


def test_clean_row_labels_unique(spark, odd_dir):
    table = export.cleaned_export_table(spark, odd_dir)
    assert table.count() == table.select("row_label").distinct().count()
    assert table.columns[0] == "row_label"
