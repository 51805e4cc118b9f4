"""Period predicates and literals for wall-clock (``timestamp_ntz``) columns.

Filters are written as ranges on the raw column so that they reach the Parquet scan as pushed filters and,
on date-partitioned tables, prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Moment = dt.datetime | dt.date | str


def as_datetime(value: Moment) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: Moment) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value[:10])


def ts_lit(value: Moment) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: Moment) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def in_half_open(ts: Column, start: Moment, end: Moment) -> Column:
    """start <= ts < end."""
    return (ts >= ts_lit(start)) & (ts < ts_lit(end))


def in_closed(ts: Column, start: Moment, end: Moment) -> Column:
    """start <= ts <= end, time of day kept."""
    return (ts >= ts_lit(start)) & (ts <= ts_lit(end))


def on_day(ts: Column, day: Moment) -> Column:
    """The timestamp falls on the calendar date ``day``."""
    d = as_date(day)
    return in_half_open(ts, d, d + dt.timedelta(days=1))


def on_days(ts: Column, first: Moment, last: Moment) -> Column:
    """The calendar date of the timestamp lies between two dates, both included."""
    return in_half_open(ts, as_date(first), as_date(last) + dt.timedelta(days=1))
