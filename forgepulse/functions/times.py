"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Return `as_utc(value)` as a timestamp literal."""
    return lit(as_utc(value))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, which are negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def whole_units_between(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the elapsed time in whole units, truncated toward zero, ignoring calendar boundaries."""
    return call_function("div", micros_between(start, end), lit(unit))


def period_number(timestamp: Column | str, unit: int) -> Column:
    """Return the index since the epoch of the period (such as hour or day) containing `timestamp`."""
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing `timestamp`."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)
