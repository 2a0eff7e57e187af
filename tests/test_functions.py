"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pipecast.functions import (
    canonical_stage,
    fiscal_quarter_number,
    fiscal_year,
    snapshot_day,
    stage_probability,
    status_of,
)


def test_snapshot_day_is_next_thursday(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 2),), (dt.date(2019, 1, 3),), (dt.date(2019, 1, 4),)], "d date")
    got = [r[0] for r in df.select(snapshot_day("d")).collect()]
    assert got == [dt.date(2019, 1, 3), dt.date(2019, 1, 3), dt.date(2019, 1, 10)]


def test_fiscal_quarters_end_in_january(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 1),), (dt.date(2019, 2, 1),), (dt.date(2020, 1, 1),)], "m date")
    got = [(r[0], r[1]) for r in df.select(fiscal_year("m"), fiscal_quarter_number("m")).collect()]
    assert got == [(2019, 4), (2020, 1), (2020, 4)]


def test_stage_lookups(spark):
    df = spark.createDataFrame([("On Hold",), ("7. Closing",), ("3. Discovery",), ("Mystery",), (None,)], "s string")
    out = df.select(canonical_stage("s").alias("c")).select("c", stage_probability("c"), status_of("c")).collect()
    assert [tuple(r) for r in out] == [
        ("Lost", 0.0, "Lost"),
        ("6. Final bid", 0.9, "Open"),
        ("3. Discovery", 0.25, "Open"),
        ("Mystery", None, "Open"),
        (None, None, "Open"),
    ]
