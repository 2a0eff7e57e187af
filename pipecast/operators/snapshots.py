"""Snapshot history: trimming, product mix, rollup to opportunity snapshots,
outcome labels, days-to-close targets and the won ledger.

Shuffle plan: the rollup shuffles product lines on its group keys after a
map-side partial sum; every per-opportunity quantity (first and last upload,
outcome, targets, next close) then comes from one shuffle of the much smaller
rollup on ``opportunity_name``. A single opportunity has at most one rollup row
per upload date and attribute variant, so these window groups are bounded by the
calendar, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecast import config
from pipecast.functions import status_of

KEYS = list(config.ROLLUP_KEYS)


def trim_repeated_closes(lines: DataFrame) -> DataFrame:
    """Keep open lines (null stage included) and closed lines whose stage differs
    from the stage a week earlier, dropping the weekly repeats of a close."""
    stage, last = F.col("stage"), F.col("last_stage")
    closed = F.coalesce(stage.isin(*config.CLOSED_STAGES), F.lit(False))
    changed = F.coalesce(~stage.eqNullSafe(last), F.lit(False))
    return lines.filter(~closed | changed)


def product_mix(lines: DataFrame) -> DataFrame:
    """Line count per (opportunity, upload date, product); repeated lines count each time."""
    return (
        lines.filter(F.col("product").isNotNull())
        .groupBy("opportunity_name", "upload_date", "product")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def product_counts(lines: DataFrame) -> DataFrame:
    """Product mix of each (opportunity, upload date) as a ``map<product, lines>``.

    A snapshot holds one entry per product it lists, so the collected map is
    bounded by the product catalogue.
    """
    return (
        product_mix(lines)
        .groupBy("opportunity_name", "upload_date")
        .agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("product", "n_lines")))).alias(
                "product_counts"
            )
        )
    )


def rollup_snapshots(lines: DataFrame, with_product_counts: bool = True) -> DataFrame:
    """One row per distinct combination of the group columns, with summed volume,
    simplified status and the snapshot's product mix.

    Lines with a null group column are dropped from the rollup but still count
    in the product mix of their (opportunity, upload date).
    """
    rolled = (
        lines.dropna(subset=KEYS)
        .groupBy(*KEYS)
        .agg(F.sum("volume").alias("volume"))
        .withColumn("status", status_of("stage"))
    )
    if with_product_counts:
        rolled = rolled.join(product_counts(lines), ["opportunity_name", "upload_date"], "left")
    else:
        rolled = rolled.withColumn("product_counts", F.lit(None).cast("map<string,bigint>"))
    return rolled.select(*KEYS, "status", "volume", "product_counts")


def outcome_labels(rollup: DataFrame) -> DataFrame:
    """Outcome per opportunity: Won if any row is Won, else Lost if any is Lost, else Open."""
    status = F.col("status")
    return rollup.groupBy("opportunity_name").agg(
        F.when(F.max((status == config.WON).cast("int")) == 1, F.lit(config.WON))
        .when(F.max((status == config.LOST).cast("int")) == 1, F.lit(config.LOST))
        .otherwise(F.lit(config.OPEN))
        .alias("outcome"),
        F.countDistinct("upload_date").alias("n_snapshots"),
        F.min("upload_date").alias("first_upload"),
        F.max("upload_date").alias("last_upload"),
        F.min(F.when(status == config.WON, F.col("upload_date"))).alias("won_upload"),
    )


def annotate_history(rollup: DataFrame) -> DataFrame:
    """Add outcome and days-to-close targets to every rollup row.

    With F and L the first and last upload of the opportunity:
    ``timediff`` is u - F for closed rows and u - L for open rows;
    ``time_diff_to_close`` is T_L - timediff + 7 for open rows and
    T_F - timediff for closed rows, where T_L is the timediff at L (closed row
    preferred) and T_F that at F (open row preferred); ``days_to_close`` is the
    number of days to the next later closed snapshot (open rows only);
    ``timediff_since_create`` is u minus the earliest creation date.
    """
    w = Window.partitionBy("opportunity_name")
    after = Window.partitionBy("opportunity_name").orderBy("_u").rangeBetween(1, Window.unboundedFollowing)
    status = F.col("status")
    closed = (status != config.OPEN).cast("int")
    df = rollup.withColumn("_u", F.unix_date("upload_date")).withColumn("_closed", closed)
    df = df.select(
        "*",
        F.min(F.struct("_u", "_closed")).over(w).alias("_lo"),
        F.max(F.struct("_u", "_closed")).over(w).alias("_hi"),
        F.max((status == config.WON).cast("int")).over(w).alias("_any_won"),
        F.max((status == config.LOST).cast("int")).over(w).alias("_any_lost"),
        F.min("created").over(w).alias("_first_created"),
        F.min(F.when(F.col("_closed") == 1, F.col("_u"))).over(after).alias("_next_close"),
    )
    first, last = F.col("_lo._u"), F.col("_hi._u")
    is_open = F.col("_closed") == 0
    timediff = F.when(is_open, F.col("_u") - last).otherwise(F.col("_u") - first)
    t_last = F.when(F.col("_hi._closed") == 1, last - first).otherwise(F.lit(0))
    t_first = F.when(F.col("_lo._closed") == 0, first - last).otherwise(F.lit(0))
    return df.select(
        *rollup.columns,
        F.when(F.col("_any_won") == 1, F.lit(config.WON))
        .when(F.col("_any_lost") == 1, F.lit(config.LOST))
        .otherwise(F.lit(config.OPEN))
        .alias("outcome"),
        timediff.cast("int").alias("timediff"),
        F.datediff("upload_date", "_first_created").alias("timediff_since_create"),
        F.when(is_open, t_last - timediff + 7).otherwise(t_first - timediff).cast("int").alias("time_diff_to_close"),
        F.when(is_open, F.col("_next_close") - F.col("_u")).cast("int").alias("days_to_close"),
    )


def snapshot_targets(annotated: DataFrame) -> DataFrame:
    """Targets per distinct (opportunity, upload date, status)."""
    return annotated.select(
        "opportunity_name",
        "upload_date",
        "status",
        "timediff",
        "timediff_since_create",
        "time_diff_to_close",
        "days_to_close",
    ).distinct()


LABELLED_COLUMNS = [*KEYS, "volume", "label", "time_diff_to_close", "days_to_close", "timediff_since_create"]


def labelled_open_rows(annotated: DataFrame, keep_product_counts: bool = False) -> DataFrame:
    """Open rows of opportunities that closed at some time, with the win label."""
    extra = ["product_counts"] if keep_product_counts else []
    return annotated.filter(
        (F.col("status") == config.OPEN) & F.col("outcome").isin(*config.CLOSED_STAGES)
    ).select(
        *KEYS,
        "volume",
        (F.col("outcome") == config.WON).cast("int").alias("label"),
        "time_diff_to_close",
        "days_to_close",
        "timediff_since_create",
        *extra,
    )


def won_ledger(rollup: DataFrame) -> DataFrame:
    """Every rollup row in stage Won: the actual revenue of the backtests."""
    return rollup.filter(F.col("status") == config.WON).select("opportunity_name", "upload_date", "volume")
