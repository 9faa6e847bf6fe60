"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

Built-ins such as ``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to the session
time zone, which shifts values around daylight-saving transitions. These helpers avoid that
conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first date of the month, a cheaper grouping key than ``month_label``."""
    return F.trunc(date_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.substring(date_of(timestamp).cast("string"), 1, 7)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.hour(timestamp).cast(
        "interval hour"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def trip_seconds() -> Column:
    """Return the trip duration in seconds, from ``pickup_at`` to ``dropoff_at``."""
    return seconds_between("pickup_at", "dropoff_at")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(midnight(_EPOCH), timestamp)


def in_period(timestamp: Column | str, start: date, end: date) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    return (_to_column(timestamp) >= midnight(start)) & (
        _to_column(timestamp) < midnight(end)
    )


def in_date_range(timestamp: Column | str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp's date is between ``first_day`` and ``last_day``, inclusive."""
    return in_period(timestamp, first_day, last_day + timedelta(days=1))


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per date from ``first_day`` to ``last_day``, inclusive."""
    offsets = F.sequence(F.lit(0), F.lit((last_day - first_day).days), F.lit(1))
    return F.explode(
        F.transform(offsets, lambda n: F.date_add(date_of(midnight(first_day)), n))
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
