"""UTC calendar dates, periods and durations.

Timestamps are instants.  Every date a report shows is the UTC calendar date of an instant,
computed from its microseconds since the epoch, so results do not depend on the session time
zone.  Year and date-range filters compare the raw column with UTC instants, which lets
Parquet skip row groups (a ``year(ts) = y`` filter would not be pushed down).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
GRAINS = ("day", "week", "month", "quarter", "year")
WEEK_STARTS = ("sunday", "monday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(day: dt.date) -> Column:
    """Literal for midnight UTC at the start of ``day``."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ts_between_dates(ts, first: dt.date, last: dt.date) -> Column:
    """True when the UTC date of ``ts`` lies in ``[first, last]`` (both whole days)."""
    c = _col(ts)
    return (c >= utc_instant(first)) & (c < utc_instant(last + dt.timedelta(days=1)))


def ts_in_year(ts, year: int) -> Column:
    """True when the UTC date of ``ts`` falls in ``year``; pushed down as a range."""
    return ts_between_dates(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))


def date_between(d, first: dt.date, last: dt.date) -> Column:
    """True when a DATE column lies in ``[first, last]``."""
    c = _col(d)
    return (c >= F.lit(first)) & (c <= F.lit(last))


def date_in_year(d, year: int) -> Column:
    return date_between(d, dt.date(year, 1, 1), dt.date(year, 12, 31))


def period_start(d, grain: str = "month", week_start: str = "sunday") -> Column:
    """First day of the period of ``grain`` that contains the DATE ``d``.

    Weeks start on Sunday unless ``week_start='monday'``.  Returns a DATE.
    """
    c = _col(d)
    if grain == "day":
        return c
    if grain == "week":
        if week_start not in WEEK_STARTS:
            raise ValueError(f"week_start must be one of {WEEK_STARTS}, not {week_start!r}")
        # dayofweek: 1 = Sunday ... 7 = Saturday
        back = F.dayofweek(c) - 1 if week_start == "sunday" else (F.dayofweek(c) + 5) % 7
        return F.date_sub(c, back)
    if grain in ("month", "quarter", "year"):
        return F.trunc(c, grain)
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def previous_period(p, grain: str) -> Column:
    """Start of the calendar period immediately before the period starting at ``p``."""
    c = _col(p)
    if grain == "day":
        return F.date_sub(c, 1)
    if grain == "week":
        return F.date_sub(c, 7)
    months = {"month": 1, "quarter": 3, "year": 12}
    if grain in months:
        return F.add_months(c, -months[grain])
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def days_between(start_ts, end_ts) -> Column:
    """Signed calendar days from the UTC date of ``start_ts`` to that of ``end_ts``."""
    return F.datediff(utc_date(end_ts), utc_date(start_ts))


def calendar_months_between(start_date, end_date) -> Column:
    """Month boundaries crossed between two DATEs: January 31 to February 1 is 1."""
    s, e = _col(start_date), _col(end_date)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
