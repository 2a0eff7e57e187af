"""The revenue range of open deals against full enumeration and hand-worked chances."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from pipecast.operators import revenue_range as rr
from pipecast.plans import funnel


def _enumerated(deals: list[tuple[float, float]]) -> rr.Distribution:
    """All outcomes of a few deals."""
    totals, chances = [], []
    for won in itertools.product((0, 1), repeat=len(deals)):
        totals.append(sum(v for w, (v, _) in zip(won, deals) if w))
        chances.append(np.prod([p if w else 1 - p for w, (_, p) in zip(won, deals)]))
    order = np.argsort(totals)
    return np.array(totals)[order], np.array(chances)[order]


def _slack(exact: rr.Distribution, value: float, q: float) -> float:
    """How far a value is from being a q-quantile, as a probability."""
    below, up_to = exact[1][exact[0] < value - 0.005].sum(), exact[1][exact[0] <= value + 0.005].sum()
    return max(below - q, q - up_to, 0)


@pytest.mark.parametrize("seed", range(4))
def test_quantiles_match_full_enumeration(monkeypatch, seed):
    rng = random.Random(seed)
    deals = [(round(rng.lognormvariate(9, 1.5), 2), rng.choice((0.02, 0.3, 0.7))) for _ in range(14)]
    exact = _enumerated(deals)
    halves = rr.sum_of_deals(*zip(*deals[:7])), rr.sum_of_deals(*zip(*deals[7:]))
    monkeypatch.setattr(rr, "POINTS", 500)
    for found in (rr.sum_of_deals(*zip(*deals)), rr.merge(*halves)):
        assert found[1].sum() == pytest.approx(1)
        assert (found[0] * found[1]).sum() == pytest.approx(sum(v * p for v, p in deals))
        assert max(_slack(exact, rr.quantile(*found, q), q) for q in (0.1, 0.5, 0.9)) <= 0.005


def test_chances_follow_the_weekly_steps(spark):
    steps = [(None, "1. Marketing", "1. Marketing", 0.5), (None, "1. Marketing", "Won", 0.25), (None, "1. Marketing", "2. Prospect", 0.25)]
    rows = rr.win_chances(spark.createDataFrame(steps, "tier string, previous_stage string, stage string, probability double"), [1, 2]).collect()
    found = {(r.stage, r.horizon_weeks): r.chance for r in rows}
    assert found["1. Marketing", 1] == 0.25 and found["1. Marketing", 2] == 0.375
    assert found["2. Prospect", 2] == 0  # nothing leaves this stage


def test_many_parts_give_the_range_of_all_deals(spark, monkeypatch):
    monkeypatch.setattr(rr, "DEALS_TOGETHER", 10)
    deals = spark.createDataFrame([(None, "1. Marketing", 100.0)] * 200 + [(None, "other", 1e9)], "tier string, stage string, value double")
    chances = spark.createDataFrame([(None, "1. Marketing", 4, 0.5)], "tier string, stage string, horizon_weeks int, chance double")
    found = {r.q: r for r in rr.revenue_range(deals, chances, horizons=[4]).collect()}
    assert [float(found[q].revenue) for q in (0.1, 0.5, 0.9)] == [9100, 10000, 10900]  # of a binomial distribution
    assert found[0.5].expected_revenue == 10000 and found[0.5].n_deals == 201
    none = rr.revenue_range(deals.limit(0), chances, horizons=[4]).collect()
    assert [(float(r.revenue), r.expected_revenue, r.n_deals) for r in none] == [(0, 0, 0)] * 3


def test_range_widens_with_the_horizon(spark, odd_dir):
    rows = sorted(funnel.open_deal_revenue_range(spark, odd_dir).collect())
    assert len(rows) == 9 and rows[0].n_deals > 0
    for low, high in zip(rows, rows[1:]):
        assert low.horizon_weeks < high.horizon_weeks or low.revenue <= high.revenue
    assert rows[0].expected_revenue <= rows[3].expected_revenue <= rows[6].expected_revenue
