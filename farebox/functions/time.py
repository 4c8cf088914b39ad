"""Calendar and duration expressions on ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(_c(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(_c(ts), "month")


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_of_file(file_name: Column | str) -> Column:
    """The ``yyyy-MM`` month embedded in a monthly file name."""
    return F.regexp_extract(_c(file_name), r"(\d{4}-\d{2})", 1)


def minute_number(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the start of the timestamp's minute.

    Computed from calendar fields of a ``timestamp_ntz``, so no time zone is
    involved.
    """
    col = _c(ts)
    days = F.datediff(F.to_date(col), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    return days * 1440 + F.hour(col) * 60 + F.minute(col)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative if reversed).

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:01 is 1.
    """
    return (minute_number(end) - minute_number(start)).cast("bigint")


def date_bound(day: str | dt.date) -> Column:
    """Midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return timestamp_literal(text[:10])


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, made from text so that no clock zone can shift it."""
    return F.lit(str(value)).cast("timestamp_ntz")


def in_date_range(ts: Column | str, lo: str, hi: str) -> Column:
    """Inclusive range where date bounds mean midnight (``BETWEEN`` semantics).

    A bare comparison of the column keeps the predicate pushable to Parquet.
    """
    col = _c(ts)
    return (col >= date_bound(lo)) & (col <= date_bound(hi))


def on_day(ts: Column | str, day: str) -> Column:
    """Timestamps on one calendar day, as a pushable half-open range."""
    start = dt.date.fromisoformat(day[:10])
    return (_c(ts) >= date_bound(start)) & (_c(ts) < date_bound(start + dt.timedelta(days=1)))


def in_year(d: Column | str, year: int) -> Column:
    """Dates or timestamps within one calendar year, as a half-open range."""
    return (_c(d) >= F.lit(dt.date(year, 1, 1))) & (_c(d) < F.lit(dt.date(year + 1, 1, 1)))
