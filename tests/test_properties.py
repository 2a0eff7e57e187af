"""Invariants of the snapshot chain and the backtest."""

from __future__ import annotations

from pyspark.sql import functions as F

from pipecast import config
from pipecast.plans import study


def test_rollup_conserves_volume(spark, sf_dir):
    lines = study.trimmed_lines(spark, sf_dir).dropna(subset=list(config.ROLLUP_KEYS))
    rolled = study.rollup(spark, sf_dir)
    assert lines.agg(F.sum("volume")).first()[0] == rolled.agg(F.sum("volume")).first()[0]


def test_monthly_and_quarterly_totals_agree(spark, sf_dir):
    m = study.revenue_by_month(spark, sf_dir).groupBy("upload_date").agg(
        F.sum("guessed").alias("g"), F.sum("actual").alias("a")
    )
    q = study.revenue_by_quarter(spark, sf_dir).groupBy("upload_date").agg(
        F.sum("guessed").alias("g"), F.sum("actual").alias("a")
    )
    rows = m.join(q.withColumnRenamed("g", "qg").withColumnRenamed("a", "qa"), "upload_date", "full").collect()
    assert rows
    for r in rows:
        assert r["a"] == r["qa"]
        assert abs(r["g"] - r["qg"]) <= 1e-6 * max(1.0, abs(r["g"]))


def test_backtest_does_not_depend_on_partitioning(spark, sf_dir):
    base = {r["upload_date"]: r for r in study.stage_rule_backtest_errors(spark, sf_dir).collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["upload_date"]: r for r in study.stage_rule_backtest_errors(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base.keys() == again.keys()
    for k, r in base.items():
        assert r["n_months"] == again[k]["n_months"] and r["n_quarters"] == again[k]["n_quarters"]
        assert abs(r["monthly_mae"] - again[k]["monthly_mae"]) <= 1e-6 * max(1.0, r["monthly_mae"])
