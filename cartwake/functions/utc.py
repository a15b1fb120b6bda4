"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime.

    Collecting timestamps directly would return naive datetimes in local time.
    """
    if micros is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, from the epoch, of the ``seconds``-long bucket containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``seconds``-long bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def shift_time(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24))


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the time of day as ``HH:mm``."""
    parts = (hour_of_day(timestamp), F.pmod(time_bucket(timestamp, MINUTE), F.lit(60)))
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))
