"""Pipeline reports over snapshots: open value per week, revenue outlook, observed
win rates, stage counts, column profile and list-price comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecast import config
from pipecast.functions import month_start, stage_probability
from pipecast.operators.joins import broadcast_if_small


def open_value_by_week(rollup: DataFrame) -> DataFrame:
    """Per upload date: open deals, their volume and stage-weighted volume, and the
    number of deals seen Won or Lost."""
    status, opp = F.col("status"), F.col("opportunity_name")
    is_open = status == config.OPEN
    weighted = F.col("volume").cast("double") * stage_probability("stage")
    return rollup.groupBy("upload_date").agg(
        F.countDistinct(F.when(is_open, opp)).alias("n_open"),
        F.coalesce(F.sum(F.when(is_open, F.col("volume"))), F.lit(0)).cast("decimal(38,2)").alias("open_volume"),
        F.coalesce(F.sum(F.when(is_open, weighted)), F.lit(0.0)).alias("weighted_volume"),
        F.countDistinct(F.when(status == config.WON, opp)).alias("n_won"),
        F.countDistinct(F.when(status == config.LOST, opp)).alias("n_lost"),
    )


def latest_open_rows(rollup: DataFrame) -> DataFrame:
    """Open rollup rows at the latest upload date of the table."""
    latest = rollup.agg(F.max("upload_date")).scalar()
    return rollup.filter((F.col("upload_date") == latest) & (F.col("status") == config.OPEN))


def stage_rule_revenue_outlook(rollup: DataFrame) -> DataFrame:
    """Monthly revenue expected from the deals open at the latest upload date,
    each weighted by its stage probability and placed at u + expected_closing."""
    p = stage_probability("stage")
    rows = latest_open_rows(rollup).filter(p.isNotNull() & F.col("expected_closing").isNotNull())
    return (
        rows.withColumn("month", month_start(F.date_add("upload_date", F.col("expected_closing"))))
        .groupBy("month")
        .agg(
            F.coalesce(F.sum(F.col("volume").cast("double") * p), F.lit(0.0)).alias("forecast"),
            F.sum("volume").cast("decimal(38,2)").alias("open_volume"),
            F.countDistinct("opportunity_name").alias("n_opportunities"),
        )
    )


def empirical_stage_win_rates(scores: DataFrame) -> DataFrame:
    """Observed share of won deals per stage next to the rule's fixed probability."""
    out = scores.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("n_won"),
        F.countDistinct("opportunity_name").alias("n_opportunities"),
    )
    p = stage_probability("stage")
    rate = F.col("n_won") / F.col("n_rows")
    return out.select(
        "stage", "n_rows", "n_won", "n_opportunities",
        rate.alias("observed_rate"), p.alias("stage_probability"), (rate - p).alias("gap"),
    )


def stage_counts(lines: DataFrame) -> DataFrame:
    """Lines per (upload date, stage) over the grid of every date and every non-null
    stage, zero cells included.

    The grid comes from a pivot on stage (its distinct values are a small
    domain) and an unpivot back to long form, so no cross join is planned.
    """
    staged = lines.filter(F.col("stage").isNotNull())
    stages = [r[0] for r in staged.select("stage").distinct().orderBy("stage").collect()]
    dates_only = lines.select("upload_date").distinct()
    if not stages:
        return dates_only.select("upload_date", F.lit(None).cast("string").alias("stage"), F.lit(0).cast("bigint").alias("n_lines")).limit(0)
    safe = [f"s{i}" for i in range(len(stages))]
    wide = (
        staged.groupBy("upload_date").pivot("stage", stages).count()
        .toDF("upload_date", *safe)
    )
    wide = dates_only.join(wide, "upload_date", "left")
    return wide.select(
        "upload_date",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_lines"))
                    for s, c in zip(stages, safe)
                ]
            )
        ),
    )


TEXT_PROFILE_COLUMNS = (
    "opportunity_name", "customer", "industry", "region", "campaign",
    "customer_type", "owner", "stage", "product", "last_stage",
)
NUMBER_PROFILE_COLUMNS = ("price", "amount", "volume", "expected_closing")
DATE_PROFILE_COLUMNS = ("upload_date", "created")


def snapshot_profile(lines: DataFrame, max_levels: int = 20) -> DataFrame:
    """Per text column the most frequent levels (the rest as '(Other)' when there are
    more than ``max_levels``); per number or date column min, quartiles, mean, max;
    a 'nulls' row wherever nulls occur."""
    text_cols = [c for c in TEXT_PROFILE_COLUMNS if c in lines.columns]
    long_text = lines.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in text_cols])
        ).alias("_kv")
    ).select("_kv.*")
    counts = long_text.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.filter(F.col("level").isNotNull())
    nulls = counts.filter(F.col("level").isNull()).select(
        "column_name", "level", F.lit("nulls").alias("stat"), F.col("n").cast("double").alias("value")
    )
    per_column = levels.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_levels"), F.sum("n").alias("_total")
    )
    # row_number <= k is planned as a per-partition group limit before the shuffle,
    # so only the top levels of each column travel.
    top_w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("level"))
    top = levels.withColumn("_rn", F.row_number().over(top_w)).filter(F.col("_rn") <= max_levels)
    top = top.join(broadcast_if_small(per_column, 10_000), "column_name")
    keep = F.when(F.col("_levels") <= max_levels, F.lit(True)).otherwise(F.col("_rn") <= max_levels - 1)
    shown = top.filter(keep)
    level_rows = shown.select("column_name", "level", F.lit("count").alias("stat"), F.col("n").cast("double").alias("value"))
    shown_sum = shown.groupBy("column_name").agg(F.sum("n").alias("_shown"))
    other = (
        per_column.filter(F.col("_levels") > max_levels)
        .join(shown_sum, "column_name")
        .select(
            "column_name", F.lit("(Other)").alias("level"), F.lit("count").alias("stat"),
            (F.col("_total") - F.col("_shown")).cast("double").alias("value"),
        )
    )
    numeric = [(c, F.col(c).cast("double")) for c in NUMBER_PROFILE_COLUMNS if c in lines.columns]
    numeric += [(c, F.unix_date(F.col(c)).cast("double")) for c in DATE_PROFILE_COLUMNS if c in lines.columns]
    stats = lines.agg(
        *[
            F.struct(
                F.min(x).alias("min"),
                F.percentile(x, F.lit(0.25)).alias("q1"),
                F.percentile(x, F.lit(0.5)).alias("median"),
                F.avg(x).alias("mean"),
                F.percentile(x, F.lit(0.75)).alias("q3"),
                F.max(x).alias("max"),
                (F.count(F.lit(1)) - F.count(x)).cast("double").alias("nulls"),
            ).alias(c)
            for c, x in numeric
        ]
    )
    stat_names = ("min", "q1", "median", "mean", "q3", "max", "nulls")
    number_rows = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("level"),
                        F.lit(s).alias("stat"), F.col(f"`{c}`.{s}").alias("value"),
                    )
                    for c, _ in numeric
                    for s in stat_names
                ]
            )
        )
    ).filter((F.col("stat") != "nulls") | (F.col("value") > 0))
    return level_rows.unionByName(other).unionByName(nulls).unionByName(number_rows)


def list_price_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """List price of each line by product (smallest list position wins; valid_from is
    ignored), with list volume and the gap between price and list price."""
    first_price = prices.groupBy("product_code").agg(
        F.min_by("list_price", "list_pos").alias("list_price")
    )
    joined = lines.join(
        broadcast_if_small(first_price), lines["product"] == first_price["product_code"], "left"
    )
    return joined.select(
        "row_label",
        "product",
        F.col("list_price"),
        (F.col("list_price") * F.col("amount")).alias("list_volume"),
        (F.col("price") - F.col("list_price")).alias("price_gap"),
    )
