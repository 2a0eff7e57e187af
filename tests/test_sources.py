"""Readers and writers: exact round trips through CSV and Parquet."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from pipecast import config
from pipecast.sources import (
    EXPORT_LINE_SCHEMA,
    SNAPSHOT_SCHEMA,
    read_export_files,
    read_export_lines,
    read_snapshots,
    write_snapshots,
    write_table,
)


def _export_rows():
    # Made-up export lines, including empty and unparsable text.
    ts = dt.datetime(2019, 1, 4, 2, 0, 0)
    return [
        (1, "movement_2019-01-03.csv", ts, "03.01.2019", "OP-000000001", "Retail", None, "Acme GmbH ", None,
         "New Business", "OWN-001", "PRD-1000", "1828.75", "15", "27431.25", "01.03.2019", "01.12.2018"),
        (2, "movement_2019-01-03_resend.csv", ts, "3.1.2019", "OP-000000001", "Retail", "North", "Acme GmbH ", "Fair",
         "New Business", "OWN-001", "PRD-1001", "7.5", "2", "", "TBD", None),
    ]


def test_export_csv_round_trip(spark):
    df = spark.createDataFrame(_export_rows(), EXPORT_LINE_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-export-csv-")
    df.write.mode("overwrite").options(
        header="true", sep=";", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(folder)
    back = read_export_lines(spark, folder, fmt="csv")
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in df.collect())
    # CSV cannot tell an empty string from a missing value.
    want = [tuple(None if v == "" else v for v in r) for r in want]
    assert got == want


def test_snapshot_parquet_and_csv_round_trip(spark):
    rows = [
        (0, dt.date(2021, 2, 11), "GEN-00-000000", "CUST-0000008", None, "REG_01", "CMP_1", "New Business",
         "OWN_04", "2. Prospect", "PRD-1666", Decimal("200.00"), Decimal("7.00"), Decimal("1400.00"), 112,
         dt.date(2021, 2, 7), "1. Marketing"),
    ]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    for fmt in ("parquet", "csv"):
        folder = tempfile.mkdtemp(prefix=f"run-snap-{fmt}-")
        write_snapshots(df, folder, fmt=fmt)
        back = read_snapshots(spark, folder, fmt=fmt)
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_write_table_returns_written_rows(spark):
    df = spark.range(5)
    folder = tempfile.mkdtemp(prefix="run-table-")
    assert sorted(r[0] for r in write_table(df, folder).collect()) == list(range(5))


def _file(folder: Path, name: str, headers: list[str], *lines: list[str], start: str = "") -> None:
    quoted = ['"' + value.replace('"', '""') + '"' for row in (headers, *lines) for value in row]
    rows = [";".join(quoted[i : i + len(headers)]) for i in range(0, len(quoted), len(headers))]
    (folder / name).write_bytes((start + "\n".join(rows) + "\n").encode())


def test_export_files_are_read_by_their_own_headers(spark, tmp_path):
    headers = list(config.EXPORT_HEADERS.values())
    # Made-up values that a careless reader would change.
    values = [' 03.01.2019', "007", "a;b", 'say "hi"', "line\r\nbreak\n", "", "ß€ ", "NULL", "#1", "1.50", "\\", "TBD", "'x'", "-"]
    _file(tmp_path, "movement_a.csv", headers, values, values)
    _file(tmp_path, "movement_b+c d.csv", ["Remark", *headers[::-1]], ["other", *values[::-1]], start="\ufeff")
    _file(tmp_path, "movement_e.csv", headers)
    rows = read_export_files(spark, str(tmp_path)).collect()
    want = tuple(v or None for v in values)
    assert sorted(tuple(r) for r in rows) == sorted([("movement_a.csv", *want)] * 2 + [("movement_b+c d.csv", *want)])


def test_export_file_without_a_header_is_refused(spark, tmp_path):
    headers = list(config.EXPORT_HEADERS.values())
    _file(tmp_path, "whole.csv", headers, headers)
    _file(tmp_path, "broken.csv", headers[:-1], headers[:-1])
    with pytest.raises(Exception, match=r"broken.csv has no column with the header 'Created on'"):
        read_export_files(spark, str(tmp_path)).collect()


def test_snapshot_files_may_leave_the_row_label_without_a_header(spark, tmp_path):
    names = [f.name for f in SNAPSHOT_SCHEMA][1:]
    (tmp_path / "snapshots.csv").write_text(f",{','.join(names)}\n17,2021-02-11,GEN-1{',' * (len(names) - 2)}\n")
    row = read_snapshots(spark, str(tmp_path), fmt="csv", labelled=False).collect()[0]
    assert (row.row_label, row.upload_date, row.opportunity_name, row.stage) == (17, dt.date(2021, 2, 11), "GEN-1", None)


def test_wide_export_files_are_read_whole(spark, tmp_path):
    headers = [f"Remark {i}" for i in range(200)] + list(config.EXPORT_HEADERS.values())
    _file(tmp_path, "wide.csv", headers, [str(i) for i in range(len(headers))])
    (tmp_path / "empty.csv").write_text("")
    rows = read_export_files(spark, str(tmp_path))
    assert [tuple(r) for r in rows.collect()] == [("wide.csv", *(str(200 + i) for i in range(len(config.EXPORT_HEADERS))))]
    assert "Arrow" not in rows._jdf.queryExecution().executedPlan().toString()  # rows don't pass through Python
