"""Small hand-worked cases with known answers (rows built here)."""

from __future__ import annotations

import datetime as dt

import pytest
from pipecast.operators import snapshots as snap

D0 = dt.date(2019, 1, 3)


def _day(k: int) -> dt.date:
    return D0 + dt.timedelta(days=7 * k)


def test_labels_and_targets(spark):
    histories = {
        "A": ["Open", "Open", "Open", "Won"],
        "B": ["Open", "Lost"],
        "C": ["Open", "Open"],
        "D": ["Open", "Lost", "Open"],
        "E": ["Open", "Lost", "Won"],
    }
    rows = [(o, _day(i), s, D0) for o, hist in histories.items() for i, s in enumerate(hist)]
    df = spark.createDataFrame(rows, "opportunity_name string, upload_date date, status string, created date")
    got = {(r["opportunity_name"], r["upload_date"]): r for r in snap.annotate_history(df).collect()}

    def col(o, name):
        return [got[(o, _day(i))][name] for i in range(len(histories[o]))]

    assert col("A", "timediff") == [-21, -14, -7, 21]
    assert col("A", "time_diff_to_close")[:3] == [49, 42, 35]
    assert col("A", "days_to_close")[:3] == [21, 14, 7]
    assert col("B", "time_diff_to_close")[0] == 21 and col("B", "days_to_close")[0] == 7
    assert col("C", "days_to_close") == [None, None] and col("C", "outcome") == ["Open", "Open"]
    assert [col("D", "time_diff_to_close")[i] for i in (0, 2)] == [21, 7]
    assert [col("D", "days_to_close")[i] for i in (0, 2)] == [7, None]
    assert col("D", "outcome")[0] == "Lost"
    assert col("E", "time_diff_to_close")[0] == 35 and col("E", "days_to_close")[0] == 7
    assert col("E", "outcome")[0] == "Won"
