"""Reporting periods: the calendar month before a run date.

Periods are half-open ``[start, end)`` ranges of zoneless timestamps.  Filters
compare the raw column with two typed literal bounds, which lets Catalyst push
both bounds into the Parquet scan (and prune month partitions) instead of
evaluating a formatted month string per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names used in report output names.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def to_date(value: dt.date | dt.datetime | str | None) -> dt.date:
    """Normalise an ``as_of`` argument; ``None`` means today on the Spark driver's clock."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


@dataclass(frozen=True)
class Period:
    """A half-open range of wall-clock timestamps, ``start <= ts < end``."""

    start: dt.datetime
    end: dt.datetime
    month: dt.date  # first day of the calendar month the period reports on

    @property
    def key(self) -> str:
        """The month as ``yyyy-MM``."""
        return f"{self.month.year:04d}-{self.month.month:02d}"

    @property
    def label(self) -> str:
        """The month as ``<English month name>_<yyyy>``, e.g. ``June_2024``."""
        return f"{MONTH_NAMES[self.month.month - 1]}_{self.month.year:04d}"

    def shifted(self, hours: int) -> "Period":
        """The same month with both bounds moved ``hours`` later."""
        delta = dt.timedelta(hours=hours)
        return Period(self.start + delta, self.end + delta, self.month)

    def contains(self, ts: Column) -> Column:
        """``start <= ts < end``; NULL timestamps are never inside."""
        return (ts >= ntz_literal(self.start)) & (ts < ntz_literal(self.end))


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` away from ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def previous_month(as_of: dt.date | dt.datetime | str | None = None) -> Period:
    """The calendar month before ``as_of``'s month, as ``[00:00 on its 1st, 00:00 on the next 1st)``."""
    day = to_date(as_of)
    end = first_of_month(day)
    start = add_months(end, -1)
    return Period(
        dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()), start
    )


def month_period(month_key: str) -> Period:
    """The period of calendar month ``yyyy-MM``."""
    start = dt.date.fromisoformat(month_key + "-01")
    end = add_months(start, 1)
    return Period(dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()), start)


def as_of_for_month(month_key: str) -> dt.date:
    """A run date whose previous month is ``month_key``."""
    return add_months(dt.date.fromisoformat(month_key + "-01"), 1)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp's wall-clock date, NULL for NULL; independent of the session time zone."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def hours_earlier(ts: Column, hours: int) -> Column:
    """The timestamp moved ``hours`` back; a fixed offset, not a time zone conversion."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def shifted_month_key(ts: Column, hours: int) -> Column:
    """``yyyy-MM`` of the timestamp after subtracting ``hours``."""
    return month_key(hours_earlier(ts, hours))
