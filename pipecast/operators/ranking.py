"""Positions and running totals in a global order, without a single-task window.

A window with no partition (or with one huge partition) sorts every row in one
task. These helpers range-partition the rows instead, total each range, turn the
range totals into offsets (one small row per range), and finish with a window
inside each range. Work per task is bounded by the range size, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.operators.joins import broadcast_if_small
from pipecast.session import checkpoint_root


def _default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str] = (),
    group_by: Sequence[str] = (),
    index_col: str = "position",
    n_ranges: int | None = None,
) -> DataFrame:
    """Add a 0-based ``index_col`` and inclusive running sums ``<c>_cum`` for
    ``sum_cols``, following ``order_by`` within each ``group_by`` group.

    ``order_by`` must be a total order within a group (add tie-breakers), so
    positions are the same on every run and layout.
    """
    n_ranges = n_ranges or _default_ranges(df)
    group_cols = [F.col(g) for g in group_by]
    # Range bounds come from a sample, and a recomputed sample may differ, so the
    # range assignment is checkpointed once and both the totals and the final
    # window read that one copy.
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n_ranges, *group_cols, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_range", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *group_by,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    within = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    running = Window.partitionBy("_range", *group_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(broadcast_if_small(offsets), ["_range", *group_by]).select(
        *[F.col(c) for c in df.columns],
        (F.col("_off_n") + F.row_number().over(within) - 1).alias(index_col),
        *[(F.col(f"_off_{c}") + F.sum(c).over(running)).alias(f"{c}_cum") for c in sum_cols],
    )
    return out
