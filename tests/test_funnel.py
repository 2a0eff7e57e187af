"""Stage-log jobs against independent SQL, and the absorbing-chain solver against
plain value iteration."""

from __future__ import annotations

import numpy as np
import pytest

from pipecast.operators import funnel as funnel_ops
from pipecast.plans import funnel, funnel_sql
from tests.compare import assert_same_rows

CASES = {
    "segment_tiers": funnel_sql.SEGMENT_TIERS_SQL,
    "weekly_stage_snapshots": funnel_sql.WEEKLY_STAGE_SNAPSHOTS_SQL,
    "stage_transition_matrix": funnel_sql.STAGE_TRANSITION_MATRIX_SQL,
    "stage_entries_by_week": funnel_sql.STAGE_ENTRIES_BY_WEEK_SQL,
    "stage_dwell_weeks": funnel_sql.STAGE_DWELL_WEEKS_SQL,
    "open_value_waterfall": funnel_sql.OPEN_VALUE_WATERFALL_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_independent_sql(spark, sf_dir, odd_dir, name, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same_rows(getattr(funnel, name)(spark, data_dir), data_dir, CASES[name])


def _iterate(rows, n_iter=20000):
    """Value iteration from 0, the definition of the reported limits."""
    states = sorted({r["previous_stage"] for r in rows} | {r["stage"] for r in rows})
    win = {s: 0.0 for s in states}
    weeks = {s: 0.0 for s in states}
    win["Won"] = 1.0
    out = {}
    by_src = {}
    for r in rows:
        by_src.setdefault(r["previous_stage"], []).append((r["stage"], r["probability"]))
    for _ in range(n_iter):
        new_win, new_weeks = dict(win), dict(weeks)
        for s, outs in by_src.items():
            new_win[s] = sum(p * win[t] for t, p in outs)
            new_weeks[s] = 1 + sum(p * weeks[t] for t, p in outs if t not in ("Won", "Lost"))
        win, weeks = new_win, new_weeks
    for s in by_src:
        out[s] = (win[s], weeks[s])
    return out


def test_markov_matches_value_iteration(spark, sf_dir):
    transitions = funnel.stage_transition_matrix(spark, sf_dir)
    got = {(r["tier"], r["stage"]): r for r in funnel_ops.stage_win_probability_markov(transitions).collect()}
    by_tier = {}
    for r in transitions.collect():
        by_tier.setdefault(r["tier"], []).append(r.asDict())
    for tier, rows in by_tier.items():
        for stage, (win, weeks) in _iterate(rows).items():
            row = got[(tier, stage)]
            assert row["win_probability"] == pytest.approx(win, abs=1e-6)
            if row["expected_weeks"] is not None:
                assert row["expected_weeks"] == pytest.approx(weeks, rel=1e-6)


def test_markov_trap_and_unreachable_states(spark):
    # A hand-built chain: stage 1 closes, stage 2 may fall into stage 3, which never moves on.
    rows = [
        ("t", "1. Marketing", "Won", 0.5),
        ("t", "1. Marketing", "Lost", 0.5),
        ("t", "2. Prospect", "3. Discovery", 0.5),
        ("t", "2. Prospect", "Won", 0.5),
        ("t", "3. Discovery", "3. Discovery", 1.0),
    ]
    df = spark.createDataFrame(rows, "tier string, previous_stage string, stage string, probability double")
    got = {r["stage"]: r for r in funnel_ops.stage_win_probability_markov(df).collect()}
    assert got["1. Marketing"]["win_probability"] == pytest.approx(0.5)
    assert got["1. Marketing"]["expected_weeks"] == pytest.approx(1.0)
    assert got["2. Prospect"]["win_probability"] == pytest.approx(0.5)
    assert got["2. Prospect"]["expected_weeks"] is None
    assert got["3. Discovery"]["win_probability"] == 0.0
    assert got["3. Discovery"]["expected_weeks"] is None
    assert np.isfinite(got["1. Marketing"]["win_probability"])


def test_waterfall_adds_up(spark, odd_dir):
    rows = sorted(funnel.open_value_waterfall(spark, odd_dir).collect())
    for before, row in zip(rows, rows[1:]):
        assert row.opening == before.closing
        assert row.closing == row.opening + row.new_value + row.reopened + row.revalued - row.won - row.lost


def test_dwell_sorts_only_the_first_week_of_each_spell(spark):
    weeks = [("a", "2021-01-07", None, "1. Marketing"), ("a", "2021-01-14", "1. Marketing", "1. Marketing"), ("a", "2021-01-21", "1. Marketing", "Won")]
    weekly = spark.createDataFrame(weeks, "opportunity_name string, day string, previous_stage string, stage string").selectExpr("*", "date(day) snapshot_date")
    dwell = funnel_ops.stage_dwell_weeks(weekly, spark.createDataFrame([("a", "best")], "opportunity_name string, tier string"))
    assert [tuple(r) for r in dwell.collect()] == [("best", "1. Marketing", 1, 2.0, 2.0)]
    sorted_rows = dwell._jdf.queryExecution().optimizedPlan().toString().split("Window [", 1)[1]
    assert any("Filter" in line and "previous_stage" in line for line in sorted_rows.splitlines())
