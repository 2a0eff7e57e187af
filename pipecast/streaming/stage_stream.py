"""Streaming jobs over the stage-change log: the current stage per opportunity,
and stage entries per week with a lateness bound.

The current stages are merged, on reading, from the distinct events that each micro-batch
has written, so no state is kept besides the source's progress. The weekly entries are a
streaming aggregation that keeps the events of each opportunity as state (re-deliveries
folded into the copy recorded first), and every micro-batch emits new results only for
the opportunities it touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast.functions import utc_date, week_monday
from pipecast.sources import STAGE_EVENT_SCHEMA
from pipecast.streaming.common import (
    all_versions,
    file_stream,
    has_versions,
    latest_versions,
    run_until_caught_up,
    start,
    write_batch_version,
)

_US = 1_000_000


def deal_events(events: DataFrame) -> DataFrame:
    """Per opportunity, the array ``events`` of its distinct events; of the rows with one
    event_id, it has the copy recorded first."""
    row = F.struct("event_id", "recorded_at", "changed_at", "stage", "owner", "volume")
    rows = events.groupBy("opportunity_name").agg(F.array_sort(F.collect_set(row)).alias("_rows"))
    is_first = lambda e, i: (i == 0) | (F.get("_rows", i - 1)["event_id"] != e["event_id"])
    return rows.select("opportunity_name", F.filter("_rows", is_first).alias("events"))


_EVENT_COLUMNS = ["recorded_at", "changed_at", "stage", "owner", "volume"]


def merge_events(parts: DataFrame) -> DataFrame:
    """Each opportunity's distinct events; of the rows with one event_id, the copy recorded first."""
    # Dealt out by opportunity, so that what follows per opportunity needs no other shuffle.
    dealt = parts.select("opportunity_name", "event_id", *_EVENT_COLUMNS).repartition("opportunity_name")
    first = dealt.groupBy("opportunity_name", "event_id").agg(F.min(F.struct(*_EVENT_COLUMNS)).alias("_first"))
    return first.select("opportunity_name", "event_id", "_first.*")


def current_stages(events: DataFrame) -> DataFrame:
    """Per opportunity, its latest change by (changed_at, event_id) among distinct events, their number and the first change."""
    last = F.max(F.struct("changed_at", "event_id", "stage", "owner", "volume")).alias("_last")
    deals = events.groupBy("opportunity_name").agg(last, F.count("*").alias("n_events"), F.min("changed_at").alias("first_changed_at"))
    return deals.select(
        "opportunity_name", "_last.stage", "_last.owner", "_last.volume", "_last.changed_at", "_last.event_id",
        "n_events", "first_changed_at",
    )


def run_current_stage_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Bring the current-stage table up to date with every event file in ``source``.

    Each micro-batch adds its distinct events as a part of the table; reading merges the parts.
    """
    stream = file_stream(spark, source, STAGE_EVENT_SCHEMA, files_per_trigger=files_per_trigger)
    run_until_caught_up(start(stream, checkpoint, lambda df, bid: write_batch_version(merge_events(df), table, bid), mode="append"))


def current_stage_table(spark: SparkSession, table: str) -> DataFrame:
    schema = merge_events(spark.createDataFrame([], STAGE_EVENT_SCHEMA)).schema
    return current_stages(merge_events(all_versions(spark, table, schema)))


_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("opportunity_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("changed_at_us", T.LongType()),
        T.StructField("recorded_at_us", T.LongType()),
    ]
)


def entry_updates(events: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """For each opportunity with new events, a row per stage entry and per late event so far."""
    late_us = int(lateness.total_seconds() * _US)
    is_late = lambda e: F.unix_micros(e["recorded_at"]) - F.unix_micros(e["changed_at"]) > late_us
    by_change = F.transform("events", lambda e: F.struct(*[e[c].alias(c) for c in ("changed_at", "event_id", "stage", "recorded_at")]))
    deals = deal_events(events).select("opportunity_name", by_change.alias("_all")).select(
        "opportunity_name",
        F.filter("_all", is_late).alias("_late"),
        F.array_sort(F.filter("_all", lambda e: ~is_late(e))).alias("_on_time"),
    )
    is_entry = lambda e, i: (i == 0) | (F.get("_on_time", i - 1)["stage"] != e["stage"])

    def row(kind: str, e: F.Column | None = None) -> F.Column:
        values = (
            [F.lit(None).cast(t) for t in ("long", "string", "long", "long")] if e is None
            else [e["event_id"], e["stage"], F.unix_micros(e["changed_at"]), F.unix_micros(e["recorded_at"])]
        )
        names = ("event_id", "stage", "changed_at_us", "recorded_at_us")
        return F.struct(F.lit(kind).alias("kind"), *[v.alias(n) for v, n in zip(values, names)])

    rows = F.concat(
        F.transform("_late", lambda e: row("late", e)),
        F.transform(F.filter("_on_time", is_entry), lambda e: row("entry", e)),
        # An empty entry list still marks the opportunity as updated.
        F.array(row("touched")),
    )
    return deals.select("opportunity_name", F.inline(rows))


def _weekly(entries: DataFrame) -> DataFrame:
    return (
        entries.withColumn("week_start", week_monday(utc_date(F.timestamp_micros("changed_at_us"))))
        .groupBy("week_start", "stage")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )


def run_weekly_entries_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(days=14),
    files_per_trigger: int | None = None,
) -> None:
    """Process every event file in ``source``: late events go to a side table, the
    entries of touched opportunities are replaced, and weeks that can no longer
    change (ended more than ``lateness`` before the latest record) are emitted once."""
    stream = file_stream(spark, source, STAGE_EVENT_SCHEMA, files_per_trigger=files_per_trigger)
    late_us = int(lateness.total_seconds() * _US)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch_version(df.filter(F.col("kind") == "late").drop("kind"), f"{out}/late_events", batch_id)
        write_batch_version(df.filter(F.col("kind") != "late"), f"{out}/entries", batch_id)
        # Files arrive in record order, so the newest record time is this batch's maximum.
        newest = df.agg(F.max("recorded_at_us")).first()[0]
        if newest is not None:
            # A week is closed once it ended more than the lateness before the newest
            # record: later on-time events all fall after it, so its entries are final.
            cut = _week_cut(newest - late_us)
            previous = _previous_cut(spark, f"{out}/close_marks", batch_id)
            if previous is None or cut > previous:
                # Only the weeks closed by this batch are counted; the filter on the
                # event time reaches the entry scan, so a batch reads the rows of
                # those weeks, not every stored version.
                window = F.col("changed_at_us") < _day_micros(cut)
                if previous is not None:
                    window = window & (F.col("changed_at_us") >= _day_micros(previous))
                fresh = _weekly(entries_view(spark, out).filter(window))
                write_batch_version(fresh, f"{out}/closed_weeks", batch_id)
                write_batch_version(
                    spark.createDataFrame([(cut,)], "cut_week date"), f"{out}/close_marks", batch_id
                )
        df.unpersist()

    run_until_caught_up(start(entry_updates(stream, lateness), checkpoint, on_batch))


def _week_cut(closed_before_us: int) -> dt.date:
    """Monday of the week holding ``closed_before_us``: every week before it has ended."""
    day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=closed_before_us)).date()
    return day - dt.timedelta(days=day.weekday())


def _day_micros(day: dt.date) -> int:
    """Start of a UTC day in microseconds since the epoch."""
    return (day - dt.date(1970, 1, 1)).days * 86_400 * _US


def _previous_cut(spark: SparkSession, marks: str, batch_id: int) -> dt.date | None:
    """The furthest cut of the batches before ``batch_id`` (one small row per batch).
    A replayed batch ignores its own earlier mark, so its rewrite covers the same weeks."""
    if not has_versions(spark, marks):
        return None
    return spark.read.parquet(marks).filter(F.col("batch_id") < batch_id).agg(F.max("cut_week")).first()[0]


def closed_weeks(spark: SparkSession, out: str) -> DataFrame:
    """Weeks emitted as final so far, each once, with their entries per stage."""
    return all_versions(
        spark, f"{out}/closed_weeks", T.StructType(
            [
                T.StructField("week_start", T.DateType()),
                T.StructField("stage", T.StringType()),
                T.StructField("n_entries", T.LongType(), False),
            ]
        )
    )


def entries_view(spark: SparkSession, out: str) -> DataFrame:
    """Current entries: for each opportunity, the entry rows of its latest update."""
    table = f"{out}/entries"
    if not has_versions(spark, table):
        return spark.createDataFrame([], _ENTRY_SCHEMA)
    versions = spark.read.parquet(table)
    latest = versions.groupBy("opportunity_name").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, ["opportunity_name", "batch_id"]).filter(F.col("kind") == "entry").drop("batch_id")


def weekly_entries(spark: SparkSession, out: str) -> DataFrame:
    """Entries per week and stage over everything processed so far (closed weeks
    plus the still-open ones, which is the final answer once input ends)."""
    return _weekly(entries_view(spark, out))


def late_events(spark: SparkSession, out: str) -> DataFrame:
    """Events recorded too late to count, each once."""
    schema = T.StructType([f for f in _ENTRY_SCHEMA.fields if f.name != "kind"])
    return latest_versions(spark, f"{out}/late_events", ["opportunity_name", "event_id"], schema)
