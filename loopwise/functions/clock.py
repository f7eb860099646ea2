"""Date and time arithmetic in UTC.

All calculations use epoch microseconds, so they preserve sub-second precision and are independent
of the session time zone. Naive Python datetimes are treated as UTC.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# A Monday at midnight, so daily buckets start at midnight and weekly buckets on Monday.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)
# Sentinel in epoch microseconds: beyond any real timestamp, but safe to add and subtract without overflow.
_UNBOUNDED_MICROS = 2**61


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime."""
    return as_utc(dt).date()


def bucket_start_date(day: date, width: timedelta) -> date:
    """Return the start date of the bucket containing `day`, for a `width` in whole days."""
    return day - (day - BUCKET_ORIGIN.date()) % width


def expand_bucket_dates(start_dates: Iterable[date], width: timedelta) -> set[date]:
    """Return all dates covered by the buckets with the given start dates."""
    return {
        start + offset * DAY for start in start_dates for offset in range(width.days)
    }


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime, passing None through."""
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - EPOCH)))


def distant_past() -> Column:
    """Return the sentinel timestamp for an unbounded range start."""
    return F.timestamp_micros(F.lit(-_UNBOUNDED_MICROS))


def distant_future() -> Column:
    """Return the sentinel timestamp for an unbounded range end."""
    return F.timestamp_micros(F.lit(_UNBOUNDED_MICROS))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: Column | int) -> Column:
    """Round the integer `value` up to a multiple of `step`."""
    return value + F.pmod(-value, F.lit(step))


def floor_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, discarding the remainder."""
    return F.call_function("div", F.lit(dividend), F.lit(divisor))


def sequence_or_null(start: Column, stop: Column, step: Column | int) -> Column:
    """Return the array `start, start + step, ...` up to `stop` inclusive, or null if `start` exceeds `stop`."""
    return F.when(start <= stop, F.sequence(start, stop, F.lit(step)))


def time_bucket(
    width: timedelta,
    timestamp: Column | str = "reading_time",
    origin: datetime = BUCKET_ORIGIN,
) -> Column:
    """Return the start of the half-open bucket containing `timestamp`, with buckets aligned to `origin`."""
    if width <= timedelta(0):
        raise ValueError(f"a bucket must have a positive width, not {width}")
    epoch_micros = F.unix_micros(timestamp)
    offset = to_micros((as_utc(origin) - EPOCH) % width)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros - offset, F.lit(to_micros(width)))
    )


def utc_day(timestamp: Column | str = "reading_time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def hour_of_day(timestamp: Column | str = "reading_time") -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), F.lit(24)
    ).cast("int")


def weekday(timestamp: Column | str = "reading_time") -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_day(timestamp)) + 1


def is_weekend(timestamp: Column | str = "reading_time") -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(timestamp) >= 6


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def seconds_to_micros(seconds: Column) -> Column:
    """Convert fractional seconds to the nearest integer microseconds, or null on 64-bit overflow."""
    return F.rint(seconds * to_micros(SECOND)).try_cast("bigint")
