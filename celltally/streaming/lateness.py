"""Watermark helpers for handling late records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from celltally.functions.times import LATENESS_SECONDS, MICROS_PER_SECOND, is_on_time

# A whole number of days, to preserve window boundaries, and large enough to move any decoded time past the epoch.
_EPOCH_SHIFT_SECONDS = 1_000_000_080_000


def with_event_time_watermark(
    records: DataFrame, seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Add an event-time watermark with a delay of `seconds`. Filter first: any row can advance the watermark."""
    return records.withWatermark("eventdate", f"{seconds} seconds")


def with_retention_watermark(records: DataFrame, days: int | None) -> DataFrame:
    """Add an enqueue-time watermark that evicts state after `days`. None retains state indefinitely."""
    return (
        records
        if days is None
        else records.withWatermark("enqueuedtime", f"{days} days")
    )


def aggregate_finalized_windows(
    records: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Apply the windowed aggregation `aggregate` after `with_event_time_watermark`, supporting any event time.

    Spark's initial watermark is the Unix epoch, so it would immediately drop pre-1970 records as late. Event times
    are therefore shifted far forward before aggregating, and the result's timestamp columns are shifted back.
    """

    def shift_timestamp(column: str, direction: int) -> Column:
        return timestamp_micros(
            unix_micros(column) + direction * _EPOCH_SHIFT_SECONDS * MICROS_PER_SECOND
        )

    totals = aggregate(
        with_event_time_watermark(
            records.withColumn("eventdate", shift_timestamp("eventdate", 1)), seconds
        )
    )
    return totals.withColumns(
        {
            name: shift_timestamp(name, -1)
            for name, dtype in totals.dtypes
            if dtype == "timestamp"
        }
    )


def filter_on_time_records(
    records: DataFrame, seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Keep records enqueued within `seconds` after their event time, and add a watermark. Apply other filters first.

    Checking against the broker's clock stops a tower whose clock jumps ahead from closing all windows early. If the
    feed arrives in enqueue order, these records are never behind the watermark, regardless of micro-batch boundaries.
    They can be when broker partitions lag one another. To avoid data loss, jobs can read the output of
    `lagging.run_aligned_feed`, or route those records to their `stragglers` side output.
    """
    return with_event_time_watermark(
        records.filter(is_on_time(seconds)).drop("enqueuedtime"), seconds
    )
