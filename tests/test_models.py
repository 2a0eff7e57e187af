"""Feature jobs against independent SQL; split, models and study invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pipecast.plans import models, models_sql
from tests.compare import assert_same_rows

CASES = {
    "encoder_levels": models_sql.ENCODER_LEVELS_SQL,
    "numeric_feature_ranges": models_sql.NUMERIC_FEATURE_RANGES_SQL,
    "balanced_class_weights": models_sql.BALANCED_CLASS_WEIGHTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_independent_sql(spark, sf_dir, odd_dir, name, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same_rows(getattr(models, name)(spark, data_dir), data_dir, CASES[name])


def test_group_holdout_is_exact_and_stable(spark, sf_dir):
    split = models.group_holdout_split(spark, sf_dir)
    rows = split.collect()
    n = len(rows)
    assert sum(r["is_test"] for r in rows) == math.floor(0.3 * n)
    again = {r["opportunity_name"]: r["is_test"] for r in models.group_holdout_split(spark, sf_dir).repartition(3).collect()}
    assert again == {r["opportunity_name"]: r["is_test"] for r in rows}


def test_two_stage_forecast_properties(spark, sf_dir):
    out = models.two_stage_forecast(spark, sf_dir)
    rows = out.collect()
    assert rows
    split = {r["opportunity_name"]: r["is_test"] for r in models.group_holdout_split(spark, sf_dir).collect()}
    for r in rows:
        assert split[r["opportunity_name"]]
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == int(r["probability"] > 0.5)
        assert r["predicted_days"] >= 0


def _coded_rows(spark, n, levels):
    """Made-up training rows with one categorical feature and one number."""
    rng = np.random.default_rng(3)
    cat, x = rng.integers(-1, levels, n), rng.random(n)
    y = (x + 0.1 * (cat % 3) + 0.2 * rng.normal(size=n) > 0.6).astype(int)
    rows = [(i, f"deal {i}", [int(c)], [float(v)], int(t)) for i, (c, v, t) in enumerate(zip(cat, x, y))]
    df = spark.createDataFrame(rows, "row_id long, opportunity_name string, cat_codes array<int>, num_values array<double>, label int")
    return df, cat, x, y
