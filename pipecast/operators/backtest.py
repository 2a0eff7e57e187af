"""Stage-rule scoring and the revenue backtest by month and fiscal quarter.

For each upload date u, the cohort is the opportunities with a labelled open row
at u. Forecast rows place an amount at a predicted close date; actual rows are
the won-ledger rows of cohort opportunities, at their own dates. Both sides are
summed by calendar month and by fiscal quarter and compared per upload date.

The per-date loop of a single-machine backtest becomes one join and one
group-by keyed by (u, period), so each upload date is a group, not a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast.config import BacktestConfig
from pipecast.functions import (
    default_days,
    fiscal_quarter_index,
    fiscal_quarter_number,
    fiscal_year,
    month_start,
    quarter_start_from_index,
    stage_probability,
)

ACTUAL_TYPE = "decimal(38,2)"


def stage_rule_scores(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score labelled rows with the stage rule: probability, class and default days."""
    p = stage_probability("stage")
    return labelled.select(
        "opportunity_name",
        "upload_date",
        "stage",
        "label",
        "expected_closing",
        p.alias("stage_probability"),
        (p >= threshold).cast("int").alias("predicted_class"),
        default_days("stage").alias("default_days"),
    )


def forecast_rows(
    df: DataFrame, amount: F.Column, days: F.Column, series: str, all_series: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rows (by..., upload_date, month, <series>...) placing ``amount`` at u + days;
    rows where the amount or the days are null add nothing."""
    return (
        df.select(*by, "upload_date", amount.cast("double").alias("_amount"), days.alias("_days"))
        .filter(F.col("_amount").isNotNull() & F.col("_days").isNotNull())
        .select(
            *by,
            "upload_date",
            month_start(F.date_add("upload_date", F.col("_days"))).alias("month"),
            *[
                (F.col("_amount") if s == series else F.lit(None).cast("double")).alias(s)
                for s in all_series
            ],
            F.lit(None).cast(ACTUAL_TYPE).alias("actual"),
        )
    )


def stage_rule_forecast(scored: DataFrame) -> DataFrame:
    """Guessed revenue: volume x stage probability at u + expected_closing."""
    return forecast_rows(
        scored,
        F.col("volume").cast("double") * F.col("stage_probability"),
        F.col("expected_closing"),
        "guessed",
        ["guessed"],
    )


def cohort_actuals(labelled: DataFrame, won: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per upload date, the won-ledger rows of the opportunities labelled at that date,
    with no condition on dates: wins before u count, repeated Won weeks each count."""
    cohort = labelled.select(*by, "upload_date", "opportunity_name").distinct()
    ledger = won.select(
        "opportunity_name", F.col("upload_date").alias("won_upload_date"), "volume"
    )
    return cohort.join(ledger, "opportunity_name").select(
        *by, "upload_date", "opportunity_name", "won_upload_date", "volume"
    )


def monthly_actuals(labelled: DataFrame, won: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Won revenue per (upload date, month) of each upload date's cohort.

    The won ledger is first summed per (opportunity, month), so repeated Won
    weeks are combined before the cohort join; the join then pairs each cohort
    date only with the months in which the opportunity has wins.
    """
    cohort = labelled.select(*by, "upload_date", "opportunity_name").distinct()
    won_by_month = won.groupBy("opportunity_name", month_start("upload_date").alias("month")).agg(
        F.sum("volume").alias("_won")
    )
    return cohort.join(won_by_month, "opportunity_name").select(
        *by, "upload_date", "month", F.col("_won").cast(ACTUAL_TYPE).alias("actual")
    )


def _actual_side(actuals: DataFrame, series: Sequence[str], by: Sequence[str]) -> DataFrame:
    return actuals.select(
        *by,
        "upload_date",
        "month",
        *[F.lit(None).cast("double").alias(s) for s in series],
        F.col("actual").cast(ACTUAL_TYPE).alias("actual"),
    )


def revenue_by_month(
    forecasts: DataFrame, actuals: DataFrame, series: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum each forecast series and the actuals per (upload_date, month); a month
    appears when any row falls in it, and a side without rows sums to 0.
    ``actuals`` holds (by..., upload_date, month, actual) rows, as from
    :func:`monthly_actuals`."""
    rows = forecasts.unionByName(_actual_side(actuals, series, by))
    return rows.groupBy(*by, "upload_date", "month").agg(
        *[F.coalesce(F.sum(s), F.lit(0.0)).alias(s) for s in series],
        F.coalesce(F.sum("actual"), F.lit(0).cast(ACTUAL_TYPE)).cast(ACTUAL_TYPE).alias("actual"),
    )


def revenue_by_quarter(
    monthly: DataFrame, series: Sequence[str], cfg: BacktestConfig = BacktestConfig(), by: Sequence[str] = ()
) -> DataFrame:
    """Sum months into fiscal quarters; every quarter from an upload date's first to
    its last appears, empty ones as 0."""
    end = cfg.fiscal_year_end_month
    with_q = monthly.withColumn("_q", fiscal_quarter_index("month", end))
    sums = with_q.groupBy(*by, "upload_date", "_q").agg(
        *[F.sum(s).alias(s) for s in series], F.sum("actual").alias("actual")
    )
    grid = (
        with_q.groupBy(*by, "upload_date")
        .agg(F.min("_q").alias("_lo"), F.max("_q").alias("_hi"))
        .select(*by, "upload_date", F.explode(F.sequence("_lo", "_hi")).alias("_q"))
    )
    quarters = grid.join(sums, [*by, "upload_date", "_q"], "left")
    start = quarter_start_from_index("_q", end)
    return quarters.select(
        *by,
        "upload_date",
        fiscal_year(start, end).alias("fiscal_year"),
        fiscal_quarter_number(start, end).alias("fiscal_quarter"),
        start.alias("quarter_start"),
        *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in series],
        F.coalesce(F.col("actual"), F.lit(0).cast(ACTUAL_TYPE)).cast(ACTUAL_TYPE).alias("actual"),
    )


def _errors(df: DataFrame, series: Sequence[str], prefix: str, count_name: str, by: Sequence[str] = ()) -> DataFrame:
    actual = F.col("actual").cast("double")
    return df.groupBy(*by, "upload_date").agg(
        *[F.avg(F.abs(actual - F.col(s))).alias(f"{prefix}_{s}") for s in series],
        F.count(F.lit(1)).cast("int").alias(count_name),
    )


def backtest_errors(
    cohort_dates: DataFrame,
    monthly: DataFrame,
    quarterly: DataFrame,
    series: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Per upload date: mean absolute error of each series by month and by quarter."""
    m = _errors(monthly, series, "monthly_mae", "n_months", by)
    q = _errors(quarterly, series, "quarterly_mae", "n_quarters", by)
    keys = [*by, "upload_date"]
    return (
        cohort_dates.join(m, keys, "left")
        .join(q, keys, "left")
        .fillna(0, subset=["n_months", "n_quarters"])
    )


def stage_rule_backtest(labelled: DataFrame, won: DataFrame, cfg: BacktestConfig = BacktestConfig()) -> DataFrame:
    """Per upload date, monthly and quarterly MAE of the stage-weighted forecast."""
    scored = _scored_with_volume(labelled)
    series = ["guessed"]
    monthly = revenue_by_month(stage_rule_forecast(scored), monthly_actuals(labelled, won), series)
    quarterly = revenue_by_quarter(monthly, series, cfg)
    dates = labelled.select("upload_date").distinct()
    errors = backtest_errors(dates, monthly, quarterly, series)
    return errors.select(
        "upload_date",
        F.col("monthly_mae_guessed").alias("monthly_mae"),
        F.col("quarterly_mae_guessed").alias("quarterly_mae"),
        "n_months",
        "n_quarters",
    )


def _scored_with_volume(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        "opportunity_name",
        "upload_date",
        "volume",
        "expected_closing",
        stage_probability("stage").alias("stage_probability"),
    )


def stage_rule_monthly(labelled: DataFrame, won: DataFrame) -> DataFrame:
    return revenue_by_month(
        stage_rule_forecast(_scored_with_volume(labelled)),
        monthly_actuals(labelled, won),
        ["guessed"],
    )


def backtest_summary(errors: DataFrame) -> DataFrame:
    """Unweighted means over upload dates of the monthly and quarterly errors."""
    return errors.agg(
        F.avg("monthly_mae").alias("mean_monthly_mae"),
        F.avg("quarterly_mae").alias("mean_quarterly_mae"),
        F.count(F.lit(1)).alias("n_uploads"),
    )


def closing_days_mae(labelled: DataFrame) -> DataFrame:
    """MAE of the expected days against the study target and the true days to close."""
    exp = F.col("expected_closing")
    t, d = F.col("time_diff_to_close"), F.col("days_to_close")
    both_t = t.isNotNull() & exp.isNotNull()
    both_d = d.isNotNull() & exp.isNotNull()
    return labelled.agg(
        F.avg(F.when(both_t, F.abs(t - exp))).cast("double").alias("mae_time_diff_to_close"),
        F.count(F.when(both_t, F.lit(1))).alias("n_rows"),
        F.avg(F.when(both_d, F.abs(d - exp))).cast("double").alias("mae_days_to_close"),
        F.count(F.when(both_d, F.lit(1))).alias("n_rows_closed"),
    )
