"""Sketch-based reports for very large exports: distinct counts per week,
volume quantiles per stage and key-account concentration.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so a hot key (one account holding a large
share of the lines) costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions import parse_day_month_year

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_distinct_per_week(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct opportunities and accounts per parsed upload date
    (relative standard deviation ``rsd``; 0.01 keeps estimates well inside 5%)."""
    return (
        lines.withColumn("upload_date", parse_day_month_year("dt_date"))
        .filter(F.col("upload_date").isNotNull())
        .groupBy("upload_date")
        .agg(
            F.approx_count_distinct("op_opportunity", rsd).cast("double").alias("n_opportunities"),
            F.approx_count_distinct("account", rsd).cast("double").alias("n_accounts"),
        )
    )


def approx_quantiles_by_group(
    df: DataFrame, group: str, value: str, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group with rank error at most n / ``accuracy``."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_values"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        group,
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))),
        "n_rows",
    )


def top_accounts(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most lines and their share of all lines.

    Counts are exact: a partial-aggregated group-by per account is cheap and
    satisfies any overestimate bound; the top-k step keeps k rows per task
    before merging, so nothing unbounded reaches one task.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.filter(F.col("account").isNotNull()).groupBy("account").agg(F.count(F.lit(1)).alias("n_lines"))
    top = counts.orderBy(F.col("n_lines").desc(), F.col("account")).limit(k)
    ranked = top.select(
        "account",
        "n_lines",
        (F.col("n_lines") / total).alias("share"),
    )
    # At most k rows remain, so this global window is bounded by k.
    w = Window.orderBy(F.col("n_lines").desc(), F.col("account"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "account", "n_lines", "share")
