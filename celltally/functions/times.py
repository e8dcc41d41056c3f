"""Timestamp and event-time window helpers. All times are UTC unless marked as local."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_trunc,
    dayofmonth,
    floor,
    hour,
    lit,
    month,
    unix_seconds,
    window,
    year,
)

from celltally.functions.records import as_column

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400

# Summary window duration and allowed lateness.
WINDOW_SECONDS = 600
LATENESS_SECONDS = 600

LOCAL_OFFSET = timedelta(hours=13)


def parse_instant(instant: datetime | str) -> datetime:
    """Convert an ISO string or datetime to a UTC datetime. Values without a time zone are rejected as ambiguous."""
    parsed = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if parsed.utcoffset() is None:
        raise ValueError(
            f"{instant!r} has no time zone; write it like 2019-02-01T00:00:00Z"
        )
    return parsed.astimezone(UTC)


def hour_holding(instant: datetime | str) -> datetime:
    """Truncate an instant to the start of its UTC hour."""
    return parse_instant(instant).replace(minute=0, second=0, microsecond=0)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_trunc("hour", timestamp)


def to_local_time(timestamp: Column | str, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Shift a UTC timestamp by `offset` to the network's local wall-clock time."""
    return as_column(timestamp) + lit(offset)


def is_in_time_range(
    timestamp: Column | str, start: datetime, duration: timedelta
) -> Column:
    """Check whether a timestamp is in the half-open interval `[start, start + duration)`."""
    return (as_column(timestamp) >= lit(start)) & (
        as_column(timestamp) < lit(start + duration)
    )


def count_intervals_since(
    start: datetime, timestamp: Column | str, interval_seconds: int
) -> Column:
    """Count the whole intervals of `interval_seconds` between `start` and a timestamp."""
    return floor(
        (unix_seconds(timestamp) - int(start.timestamp())) / interval_seconds
    ).cast("int")


def to_time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains a timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def format_iso_millis(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, truncated to milliseconds, e.g. 2019-02-01T00:05:09.120Z."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def extract_hour_columns(timestamp: Column | str) -> list[Column]:
    """Extract the Year, Month, Day and Hour columns from a timestamp."""
    return [
        year(timestamp).alias("Year"),
        month(timestamp).alias("Month"),
        dayofmonth(timestamp).alias("Day"),
        hour(timestamp).alias("Hour"),
    ]


def hour_key(timestamp: Column | str) -> Column:
    """Format a timestamp as the hour key used in file names, e.g. 2019020100."""
    return date_format(timestamp, "yyyyMMddHH")


def hour_path(timestamp: Column | str) -> Column:
    """Format a timestamp as an hourly archive path, e.g. 2019/02/01/00."""
    return date_format(timestamp, "yyyy/MM/dd/HH")


def event_window(
    window_seconds: int = WINDOW_SECONDS, slide_seconds: int | None = None
) -> Column:
    """Return half-open, epoch-aligned event-time windows: sliding if `slide_seconds` is given, otherwise tumbling."""
    return window(
        "eventdate",
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )


def is_on_time(lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """Check whether the delay from event time to enqueue time is in `[0, lateness_seconds)`. Never returns null."""
    event_time = col("eventdate")
    enqueued_time = col("enqueuedtime")
    lateness_cutoff = enqueued_time - lit(timedelta(seconds=lateness_seconds))
    return coalesce(
        (event_time <= enqueued_time) & (event_time > lateness_cutoff), lit(False)
    )
