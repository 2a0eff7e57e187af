"""Date expressions: UTC calendar dates, snapshot weekdays and fiscal periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MONTH_YEAR = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def parse_day_month_year(text: str | Column) -> Column:
    """Parse ``d.m.yyyy`` text (one- or two-digit day and month) to a date.

    Anything else, including empty text, surrounding spaces and impossible
    calendar dates, gives null.
    """
    text = _col(text)
    return F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d.M.yyyy"))


def snapshot_day(d: str | Column, weekday: str = "Thu") -> Column:
    """First given weekday on or after the date."""
    return F.next_day(F.date_sub(_col(d), 1), weekday)


def week_monday(d: str | Column) -> Column:
    """Monday of the ISO week containing the date."""
    return F.date_trunc("week", _col(d)).cast("date")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def fiscal_year(month: str | Column, year_end_month: int = 1) -> Column:
    """Fiscal year of a month: the calendar year in which its fiscal year ends."""
    return F.year(F.add_months(_col(month), 12 - year_end_month))


def fiscal_quarter_number(month: str | Column, year_end_month: int = 1) -> Column:
    """Quarter 1-4 of the fiscal year; with a January year end Q1 is Feb-Apr."""
    return F.quarter(F.add_months(_col(month), 12 - year_end_month))


def fiscal_quarter_index(month: str | Column, year_end_month: int = 1) -> Column:
    """Consecutive integer per fiscal quarter, so ranges of quarters can be enumerated."""
    shifted = F.add_months(_col(month), 12 - year_end_month)
    return F.year(shifted) * 4 + F.quarter(shifted) - 1


def quarter_start_from_index(index: str | Column, year_end_month: int = 1) -> Column:
    """First day of the first month of a fiscal quarter given its index."""
    index = _col(index)
    fy = F.floor(index / 4).cast("int")
    fq = (index - fy * 4).cast("int")
    calendar_q1_start = F.make_date(fy, F.lit(1), F.lit(1))
    return F.add_months(calendar_q1_start, fq * 3 - (12 - year_end_month))
