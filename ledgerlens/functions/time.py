"""Time helpers that work in UTC whatever the session time zone is.

Timestamps are instants; every calendar value the reports need (UTC date,
month, hour, weekday) is derived from epoch microseconds with exact integer
arithmetic, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    return F.unix_micros(_col(ts))


def floor_div(value, divisor: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(epoch_us(ts), US_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(floor_div(epoch_us(ts), US_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(day) -> Column:
    """1 for Monday .. 7 for Sunday, from a date column."""
    return (F.weekday(_col(day)) + 1).cast("int")


def week_start(day) -> Column:
    """The Monday starting the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(floor_div(epoch_us(ts), US_PER_HOUR) * F.lit(US_PER_HOUR))


def instant(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> Column:
    """A literal UTC instant."""
    return F.lit(dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc))


def whole_years(born, on: dt.date) -> Column:
    """Whole years completed between a birth date column and the date ``on``."""
    b = _col(born)
    not_yet = (F.month(b) > on.month) | ((F.month(b) == on.month) & (F.dayofmonth(b) > on.day))
    return (F.lit(on.year) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def hours_between(later, earlier) -> Column:
    return (epoch_us(later) - epoch_us(earlier)) / F.lit(float(US_PER_HOUR))


def days_between_instants(later, earlier) -> Column:
    return (epoch_us(later) - epoch_us(earlier)) / F.lit(float(US_PER_DAY))
