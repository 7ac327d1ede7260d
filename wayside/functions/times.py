"""Date and time functions that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

from wayside.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(time: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(time, datetime):
        time = time.replace(tzinfo=time.tzinfo or UTC) - EPOCH
    return time // timedelta(microseconds=1)


def timestamp_literal(time: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(time)))


def epoch_seconds(ts: Column | str) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return unix_micros(ts) / 1e6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's `width`-sized bucket, counted from the Unix epoch."""
    return floor_div(unix_micros(ts), to_micros(width))


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Round the timestamp down to a multiple of `width`."""
    return timestamp_micros(time_bucket(ts, width) * to_micros(width))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket(ts, HOUR), lit(24)).cast("int")


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. `to_csv` accepts a time zone, whereas `date_format` uses the session's."""
    return when(
        isnotnull(ts),
        to_csv(struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )
