"""The walk-forward win model: what a training set may know, and the quarters it reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pipecast.ml import walk_forward as wf
from pipecast.operators import snapshots as snap
from pipecast.plans import models
from pipecast.plans.study import snapshot_lines


def test_quarters_start_after_the_fiscal_year_end():
    assert wf.quarter_starts(dt.date(2018, 1, 4), dt.date(2018, 11, 1)) == [dt.date(2018, m, 1) for m in (2, 5, 8, 11)]
    assert wf.quarter_starts(dt.date(2020, 11, 5), dt.date(2021, 3, 4)) == [dt.date(2021, 2, 1)]


def test_later_uploads_change_no_training_set(spark, odd_dir):
    lines = snapshot_lines(spark, odd_dir)
    rows = wf.rows_with_history(snap.rollup_snapshots(lines))
    columns = [*snap.KEYS, "volume", "label", "timediff_since_create"]
    for cutoff in (dt.date(2021, 8, 1), dt.date(2021, 11, 1)):
        known = snap.rollup_snapshots(lines.where(F.col("upload_date") < F.lit(cutoff)))
        want = snap.labelled_open_rows(snap.annotate_history(known)).select(*columns).collect()
        got = wf.training_rows(rows, cutoff).select(*columns).collect()
        assert len(got) > 0
        assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_quarters_are_scored_by_models_of_earlier_ones(spark, odd_dir):
    rows = models.walk_forward_win_model(spark, odd_dir).collect()
    assert len({r.cutoff for r in rows}) == len(rows) > 0
    for row in rows:
        assert row.n_train > 0 and row.n_scored >= row.n_won >= 0
        assert (row.model_auc is None) == (row.n_won in (0, row.n_scored))
        assert row.model_auc is None or 0 <= row.model_auc <= 1
