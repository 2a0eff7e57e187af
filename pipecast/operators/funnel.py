"""Funnel statistics from the stage-change log: segment tiers, weekly snapshots,
weekly transition probabilities, absorbing-chain win probabilities and stage
entries per week.

The weekly snapshots are built from validity ranges: each event is assigned to
the first snapshot date on or after its UTC date, the latest event per date
wins, and each range is expanded with ``sequence`` up to the next range or the
cut-off. An opportunity yields one row per week of its life, so the expansion
is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast import config
from pipecast.functions import snapshot_day, utc_date, week_monday
from pipecast.operators.joins import broadcast_if_small

EVENT_COLUMNS = ("event_id", "opportunity_name", "stage", "owner", "industry", "region", "volume", "changed_at", "recorded_at")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy recorded first (re-deliveries repeat the id)."""
    cols = [c for c in EVENT_COLUMNS if c in events.columns]
    # Few rows share an id, so they are shuffled before they are sorted: a task then sorts
    # one shuffle partition, not all it has read.
    return (
        events.select(*cols).repartition("event_id").groupBy("event_id")
        .agg(F.min_by(F.struct(*cols), F.struct("recorded_at", *[c for c in cols if c != "recorded_at"])).alias("_e"))
        .select("_e.*")
    )


def opportunity_attributes(events: DataFrame) -> DataFrame:
    """Owner, industry and region of each opportunity's earliest event.

    Pass de-duplicated events: a re-delivered copy may carry other attribute values.
    """
    return (
        events.groupBy("opportunity_name")
        .agg(F.min_by(F.struct("owner", "industry", "region"), F.struct("changed_at", "event_id")).alias("_a"))
        .select("opportunity_name", "_a.owner", "_a.industry", "_a.region")
    )


def segment_tiers(attributes: DataFrame, rules: DataFrame, tier_order: Sequence[str] = config.TIER_ORDER) -> DataFrame:
    """First tier in ``tier_order`` with a rule listing the opportunity's owner,
    industry or region (exact text; null matches nothing); null when none does."""
    rank_map = F.create_map(*[x for i, t in enumerate(tier_order) for x in (F.lit(t), F.lit(i))])
    ranked_rules = (
        rules.select("attribute", "member", F.try_element_at(rank_map, F.col("tier")).alias("_rank"))
        .filter(F.col("_rank").isNotNull())
        .distinct()
    )
    values = attributes.select(
        "opportunity_name",
        F.explode(
            F.array(
                *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("member")) for a in ("owner", "industry", "region")]
            )
        ).alias("_kv"),
    ).select("opportunity_name", "_kv.attribute", "_kv.member").filter(F.col("member").isNotNull())
    best = (
        values.join(broadcast_if_small(ranked_rules), ["attribute", "member"])
        .groupBy("opportunity_name")
        .agg(F.min("_rank").alias("_rank"))
    )
    names = F.array(*[F.lit(t) for t in tier_order])
    return attributes.join(best, "opportunity_name", "left").select(
        "opportunity_name", "owner", "industry", "region",
        F.when(F.col("_rank").isNotNull(), F.element_at(names, F.col("_rank") + 1)).alias("tier"),
    )


def weekly_stage_snapshots(
    events: DataFrame, cutoff: dt.date = dt.date(2022, 1, 1), weekday: str = "Thu"
) -> DataFrame:
    """One row per opportunity every 7 days from the first ``weekday`` on or after its
    earliest event, strictly before ``cutoff``, carrying the latest stage forward."""
    ev = distinct_events(events).withColumn("_d", utc_date("changed_at"))
    start = ev.groupBy("opportunity_name").agg(snapshot_day(F.min("_d"), weekday).alias("_start"))
    ev = ev.join(start, "opportunity_name")
    steps = F.greatest(F.ceil(F.datediff("_d", "_start") / 7), F.lit(0)).cast("int")
    ev = ev.withColumn("_g", F.date_add("_start", steps * 7))
    ranges = ev.groupBy("opportunity_name", "_start", "_g").agg(
        F.max_by("stage", F.struct("changed_at", "event_id")).alias("stage")
    )
    w = Window.partitionBy("opportunity_name").orderBy("_g")
    cut = F.lit(cutoff)
    last_grid = F.date_add("_start", (F.floor((F.datediff(cut, "_start") - 1) / 7) * 7).cast("int"))
    ranges = ranges.select(
        "*",
        F.lag("stage").over(w).alias("_prev_range_stage"),
        F.lead("_g").over(w).alias("_next_g"),
    ).filter(F.col("_g") < cut)
    end = F.least(F.coalesce(F.date_sub("_next_g", 7), last_grid), last_grid)
    rows = ranges.select(
        "opportunity_name", "_start", "_g", "stage", "_prev_range_stage",
        F.explode(F.sequence("_g", end, F.expr("INTERVAL 7 DAYS"))).alias("snapshot_date"),
    )
    return rows.select(
        "opportunity_name",
        "snapshot_date",
        (F.datediff("snapshot_date", "_start") / 7).cast("int").alias("week_no"),
        "stage",
        F.when(F.col("snapshot_date") == F.col("_g"), F.col("_prev_range_stage"))
        .otherwise(F.col("stage"))
        .alias("previous_stage"),
    )


def weekly_values(events: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add to weekly snapshots each deal's ``value``: the last volume logged by the end of the
    date (UTC), 0 if there is none.

    Each volume is dated to the first snapshot that can see it, and carried forward from there.
    """
    start = weekly.where("week_no = 0").select("opportunity_name", F.col("snapshot_date").alias("_start"))
    known = events.where(F.col("volume").isNotNull()).join(start, "opportunity_name")
    weeks = F.greatest(F.ceil(F.datediff(utc_date("changed_at"), "_start") / 7), F.lit(0)).cast("int")
    latest = known.groupBy("opportunity_name", weeks.alias("week_no")).agg(
        F.max_by("volume", F.struct("changed_at", "event_id", "recorded_at")).alias("_volume"))
    so_far = Window.partitionBy("opportunity_name").orderBy("week_no")
    value = F.coalesce(F.last("_volume", ignorenulls=True).over(so_far), F.lit(0).cast("decimal(18,2)"))
    return weekly.join(latest, ["opportunity_name", "week_no"], "left").withColumn("value", value).drop("_volume")


def open_value_waterfall(valued: DataFrame) -> DataFrame:
    """What changed the value of open deals from each weekly snapshot to the next.

    ``valued`` comes from ``weekly_values``. The closing value of a week is the opening value
    of the next.
    """
    before = F.lag("value").over(Window.partitionBy("opportunity_name").orderBy("week_no"))
    rows = valued.withColumn("_before", before)
    is_open, was_open = ~F.col("stage").isin(*config.CLOSED_STAGES), ~F.col("previous_stage").isin(*config.CLOSED_STAGES)
    first = F.col("week_no") == 0
    parts = {
        "opening": (was_open, F.col("_before")),
        "new_value": (is_open & first, F.col("value")),
        "reopened": (is_open & ~was_open, F.col("value")),
        "revalued": (is_open & was_open, F.col("value") - F.col("_before")),
        "won": (was_open & (F.col("stage") == config.WON), F.col("_before")),
        "lost": (was_open & (F.col("stage") == config.LOST), F.col("_before")),
        "closing": (is_open, F.col("value")),
    }
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("decimal(38,2)")
    return rows.groupBy("snapshot_date").agg(*[total(*part).alias(name) for name, part in parts.items()])


def stage_transition_matrix(weekly: DataFrame, tiers: DataFrame) -> DataFrame:
    """Weekly transition probabilities from each open stage, per segment tier."""
    moves = weekly.filter(F.col("previous_stage").isin(*config.OPEN_STAGES)).join(
        tiers.select("opportunity_name", "tier"), "opportunity_name", "left"
    )
    counts = moves.groupBy("tier", "previous_stage", "stage").agg(F.count(F.lit(1)).alias("n_transitions"))
    w = Window.partitionBy("tier", "previous_stage")
    return counts.withColumn("probability", F.col("n_transitions") / F.sum("n_transitions").over(w))


_MARKOV_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("win_probability", T.DoubleType()),
        T.StructField("expected_weeks", T.DoubleType()),
    ]
)


def _absorbing_chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Win probability and expected steps to closing for one tier's chain.

    The chain of one tier has at most (open stages) x (stages) entries, so it is
    solved exactly with a small linear system: states that cannot reach a close
    get win probability 0 and no expected time; states that may get stuck in a
    non-closing stage have an unbounded expected time, also reported as null.
    """
    tier = pdf["tier"].iloc[0]
    sources = sorted(set(pdf["previous_stage"]))
    closed = set(config.CLOSED_STAGES)
    states = sorted((set(pdf["previous_stage"]) | set(pdf["stage"])) - closed)
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    q = np.zeros((n, n))
    r_won = np.zeros(n)
    r_close = np.zeros(n)
    has_out = np.zeros(n, dtype=bool)
    for prev, nxt, p in zip(pdf["previous_stage"], pdf["stage"], pdf["probability"]):
        i = idx[prev]
        has_out[i] = True
        if nxt in closed:
            r_close[i] += p
            if nxt == config.WON:
                r_won[i] += p
        else:
            q[i, idx[nxt]] += p
    for i in range(n):
        if not has_out[i]:
            q[i, i] = 1.0
    # States from which a close is reachable.
    reach = r_close > 0
    changed = True
    while changed:
        changed = False
        for i in range(n):
            if not reach[i] and np.any((q[i] > 0) & reach):
                reach[i] = True
                changed = True
    win = np.zeros(n)
    absorb = np.zeros(n)
    if reach.any():
        ridx = np.where(reach)[0]
        a = np.eye(len(ridx)) - q[np.ix_(ridx, ridx)]
        win[ridx] = np.linalg.solve(a, r_won[ridx])
        absorb[ridx] = np.linalg.solve(a, r_close[ridx])
    certain = reach & (np.abs(absorb - 1.0) < 1e-9)
    weeks = np.full(n, np.nan)
    if certain.any():
        cidx = np.where(certain)[0]
        a = np.eye(len(cidx)) - q[np.ix_(cidx, cidx)]
        weeks[cidx] = np.linalg.solve(a, np.ones(len(cidx)))
    out = pd.DataFrame(
        {
            "tier": tier,
            "stage": sources,
            "win_probability": [float(win[idx[s]]) for s in sources],
            "expected_weeks": [None if np.isnan(weeks[idx[s]]) else float(weeks[idx[s]]) for s in sources],
        }
    )
    return out


def stage_win_probability_markov(transitions: DataFrame) -> DataFrame:
    """Per tier and open stage: chance of ending Won and expected weeks to closing."""
    keyed = transitions.withColumn("_tier_key", F.coalesce(F.col("tier"), F.lit("")))
    return keyed.groupBy("_tier_key").applyInPandas(
        lambda pdf: _absorbing_chain(pdf.drop(columns=["_tier_key"])), schema=_MARKOV_SCHEMA
    )


def stage_entries(events: DataFrame) -> DataFrame:
    """Events whose stage differs from the opportunity's previous event (first events included)."""
    ev = distinct_events(events)
    w = Window.partitionBy("opportunity_name").orderBy("changed_at", "event_id")
    prev = F.lag("stage").over(w)
    return ev.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("stage"))).drop(
        "_prev"
    )


def stage_entries_by_week(entries: DataFrame) -> DataFrame:
    """Entries per Monday-started UTC week and stage, with distinct deals and entered volume."""
    return (
        entries.withColumn("week_start", week_monday(utc_date("changed_at")))
        .groupBy("week_start", "stage")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.countDistinct("opportunity_name").alias("n_opportunities"),
            F.sum("volume").alias("entered_volume"),
        )
    )


def stage_dwell_weeks(weekly: DataFrame, tiers: DataFrame) -> DataFrame:
    """How long deals stay in each open stage before moving on, per segment tier.

    A spell is a run of consecutive weekly snapshots of one opportunity in one
    stage. Only spells that end in a move to another stage count (the last, still
    running spell of a deal is left out). Reports the number of completed spells
    and the mean and median number of weeks per (tier, stage).
    """
    # Only the first week of each spell is sorted; the weeks between are counted by date.
    starts = weekly.filter(F.col("previous_stage").isNull() | (F.col("previous_stage") != F.col("stage")))
    w = Window.partitionBy("opportunity_name").orderBy("snapshot_date")
    spells = starts.select("opportunity_name", "stage", "snapshot_date", F.lead("snapshot_date").over(w).alias("_next"))
    done = (
        spells.filter(F.col("_next").isNotNull() & F.col("stage").isin(*config.OPEN_STAGES))
        .withColumn("weeks", (F.datediff("_next", "snapshot_date") / 7).cast("long"))
        .join(tiers.select("opportunity_name", "tier"), "opportunity_name", "left")
    )
    return done.groupBy("tier", "stage").agg(
        F.count(F.lit(1)).alias("n_spells"),
        F.avg("weeks").alias("mean_weeks"),
        F.percentile("weeks", F.lit(0.5)).alias("median_weeks"),
    )
