"""Calendar expressions.  A pinned ``as_of`` date replaces the wall clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def lit_date(value: str | dt.date) -> Column:
    """A date literal, built from text like ``lit_ts``."""
    return F.lit(as_date(value).isoformat()).cast("date")


def lit_ts(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Built from text, because a Python ``datetime`` literal passes through the
    process and session time zones before it becomes zone-less.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Day boundaries crossed from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(_col(end), F.to_date(_col(start)))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Calendar year of ``end`` minus calendar year of ``start``."""
    return F.year(_col(end)) - F.year(_col(start))


def week_start(c: Column | str) -> Column:
    """Monday of the week holding the date."""
    return F.trunc(_col(c), "week")


def month_start(c: Column | str) -> Column:
    """First day of the month holding the date."""
    return F.trunc(_col(c), "month")


def year_month(c: Column | str) -> Column:
    """Text ``YYYY-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def short_day_name(c: Column | str) -> Column:
    """English three-letter day name, e.g. ``Mon``."""
    return F.date_format(_col(c), "EEE")
