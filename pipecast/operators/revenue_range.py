"""The likely range of revenue from open deals, from the exact chance of each to be won.

Deals move from stage to stage by weekly transition probabilities, independently of each
other. A deal's chance to be won within some weeks follows from those alone, so the total
is a sum of independent values that come with a known chance. Its distribution is built up
deal by deal in many tasks, and the partial distributions are then merged. Where a
distribution has too many possible totals, neighbours of tiny probability share their mean;
likely totals stay exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast import config
from pipecast.operators.joins import broadcast_if_small
from pipecast.session import new_work_path
from pipecast.sources import write_table

#: Possible totals that a distribution keeps while deals are added, and those it has when two are merged.
POINTS, MERGED_POINTS = 10_000, 1_500
#: Deals that one task adds up, and partial distributions that one task merges.
DEALS_TOGETHER, MERGED_TOGETHER = 2_000, 8

Distribution = tuple[np.ndarray, np.ndarray]
NOTHING: Distribution = (np.zeros(1), np.ones(1))
_PARTIAL = "part long, horizon_weeks int, totals array<double>, chances array<double>"


def condense(totals: np.ndarray, chances: np.ndarray, points: int) -> Distribution:
    """The distribution with equal totals joined and, if it has more than ``points``, unlikely neighbours replaced by their mean."""
    order = np.argsort(totals, kind="stable")
    totals, chances = totals[order], chances[order]
    first = np.flatnonzero(np.diff(totals, prepend=-1.0) != 0)
    totals, chances = totals[first], np.add.reduceat(chances, first)
    if len(totals) <= points:
        return totals, chances
    likely = chances >= 1 / points
    cell = np.floor(np.cumsum(chances) * points)
    new = np.ones(len(totals), bool)
    new[1:] = likely[1:] | likely[:-1] | (cell[1:] != cell[:-1])
    first = np.flatnonzero(new)
    mass = np.add.reduceat(chances, first)
    means = np.add.reduceat(totals * chances, first) / np.where(mass > 0, mass, 1)
    return np.where(likely[first] | (mass == 0), totals[first], means), mass


def sum_of_deals(values: Iterable[float], chances: Iterable[float]) -> Distribution:
    """Distribution of the total value of the deals that are won."""
    totals, mass = NOTHING
    for value, chance in sorted(zip(values, chances, strict=True), reverse=True):
        if value and chance:
            totals, mass = condense(np.concatenate([totals, totals + value]), np.concatenate([mass * (1 - chance), mass * chance]), POINTS)
    return totals, mass


def merge(one: Distribution, other: Distribution) -> Distribution:
    """Distribution of the sum of two independent totals."""
    (a, p), (b, q) = condense(*one, MERGED_POINTS), condense(*other, MERGED_POINTS)
    return condense(np.add.outer(a, b).ravel(), np.multiply.outer(p, q).ravel(), POINTS)


def quantile(totals: np.ndarray, chances: np.ndarray, q: float) -> float:
    """The least total that is reached with a chance of ``q``."""
    return float(totals[min(np.searchsorted(np.cumsum(chances), q - 1e-9), len(totals) - 1)])


def win_chances(transitions: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Chance of each tier's open stages to be won within so many weeks: tier, stage, horizon_weeks, chance.

    ``transitions`` has the weekly probabilities of each (tier, previous_stage). Closed deals
    stay closed; a stage that nothing leaves stays put.
    """

    def of_tier(rows: pd.DataFrame) -> pd.DataFrame:
        stages = sorted({*rows["previous_stage"], *rows["stage"], *config.CLOSED_STAGES})
        at = {stage: i for i, stage in enumerate(stages)}
        step = np.zeros((len(stages), len(stages)))
        for before, after, chance in zip(rows["previous_stage"], rows["stage"], rows["probability"], strict=True):
            step[at[before], at[after]] = chance
        for i in np.flatnonzero(step.sum(axis=1) == 0):
            step[i, i] = 1
        found = [(rows["tier"].iloc[0], stage, weeks, float(np.linalg.matrix_power(step, weeks)[at[stage], at[config.WON]]))
                 for weeks in horizons for stage in stages]
        return pd.DataFrame(found, columns=["tier", "stage", "horizon_weeks", "chance"])

    keyed = transitions.select("tier", "previous_stage", "stage", "probability", F.coalesce("tier", F.lit("")).alias("key"))
    return keyed.groupBy("key").applyInPandas(of_tier, "tier string, stage string, horizon_weeks int, chance double")


def revenue_range(
    deals: DataFrame, chances: DataFrame, horizons: Sequence[int] = (4, 13, 26), quantiles: Sequence[float] = (0.1, 0.5, 0.9)
) -> DataFrame:
    """Quantiles and mean of the revenue won from ``deals`` (tier, stage, value) within each horizon.

    ``chances`` comes from ``win_chances``; a stage that it lacks is never won. Returns one row
    per horizon and quantile, also if there are no deals.
    """
    spark = deals.sparkSession
    known = chances.select(F.col("tier").alias("of_tier"), F.col("stage").alias("of_stage"), "horizon_weeks", "chance")
    per_stage = known.groupBy("of_tier", "of_stage").agg(F.map_from_entries(F.collect_list(F.struct("horizon_weeks", "chance"))).alias("chances"))
    joined = deals.join(broadcast_if_small(per_stage), F.col("tier").eqNullSafe(F.col("of_tier")) & (F.col("stage") == F.col("of_stage")), "left")
    rows = write_table(
        joined.select(F.col("value").cast("double").alias("value"), *[F.coalesce(F.try_element_at("chances", F.lit(h)), F.lit(0.0)).alias(f"in_{h}") for h in horizons]),
        new_work_path(spark, "open_deal_chances"))
    n_deals = rows.count()
    n_parts = 1 + n_deals // DEALS_TOGETHER

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        sums = [sum_of_deals(part["value"], part[f"in_{h}"]) for h in horizons]
        return pd.DataFrame({
            "part": part["part"].iloc[0], "horizon_weeks": list(horizons), "totals": [t for t, _ in sums], "chances": [p for _, p in sums]})

    def merge_all(parts: pd.DataFrame) -> pd.DataFrame:
        total = NOTHING
        for one in zip(parts["totals"], parts["chances"], strict=True):
            total = merge(total, one)
        return pd.DataFrame({"part": [parts["part"].iloc[0] // MERGED_TOGETHER], "horizon_weeks": [parts["horizon_weeks"].iloc[0]], "totals": [total[0]], "chances": [total[1]]})

    numbered = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns, F.monotonically_increasing_id()), F.lit(n_parts)))
    sums = write_table(numbered.groupBy("part").applyInPandas(add_up, _PARTIAL), new_work_path(spark, "revenue_parts"))
    while n_parts > 1:
        groups = sums.groupBy("horizon_weeks", F.expr(f"part div {MERGED_TOGETHER}"))
        sums = write_table(groups.applyInPandas(merge_all, _PARTIAL), new_work_path(spark, "revenue_parts"))
        n_parts = -(-n_parts // MERGED_TOGETHER)

    found = {r["horizon_weeks"]: (np.array(r["totals"]), np.array(r["chances"])) for r in sums.collect()}  # one distribution per horizon
    ranges = [(h, q, quantile(*found.get(h, NOTHING), q)) for h in horizons for q in quantiles]
    means = rows.agg(*[F.coalesce(F.sum(F.col("value") * F.col(f"in_{h}")), F.lit(0.0)).alias(str(h)) for h in horizons])
    means = means.select(F.posexplode(F.array(*means.columns)).alias("place", "expected_revenue")).select(
        F.element_at(F.array(*map(F.lit, horizons)), F.col("place") + 1).alias("horizon_weeks"), "expected_revenue")
    return spark.createDataFrame(ranges, "horizon_weeks int, q double, revenue double").join(means, "horizon_weeks").select(
        "horizon_weeks", "q", F.col("revenue").cast("decimal(38,2)").alias("revenue"), "expected_revenue", F.lit(n_deals).cast("long").alias("n_deals"))
