"""Calendar buckets in UTC, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def within_days(ts: Column, first: dt.date | None, last: dt.date | None) -> Column:
    """Whether a timestamp lies on the UTC days from ``first`` to ``last``, written as
    comparisons of the timestamp itself so that they reach the scan."""
    def midnight(day: dt.date) -> Column:
        return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    inside = ts.isNotNull()
    if first is not None:
        inside = inside & (ts >= midnight(first))
    if last is not None:
        inside = inside & (ts < midnight(last + dt.timedelta(days=1)))
    return inside


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def week_start(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
