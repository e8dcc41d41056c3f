"""Match missed calls to their callbacks with a stream-stream join."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import CALL, has_two_parties
from celltally.functions.times import is_on_time, to_time_bucket
from celltally.operators.decode import decode_records_of_type
from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import Consumer
from celltally.streaming.lateness import with_event_time_watermark
from celltally.streaming.replays import replay_in_append_mode
from celltally.streaming.stragglers import append_results

CALLBACK_WINDOW_SECONDS = 600


def match_returns(
    messages: DataFrame, within_seconds: int = CALLBACK_WINDOW_SECONDS
) -> DataFrame:
    """Return one row per pair of missed call and answered callback within `within_seconds`, in any arrival order.

    The time bucket is part of the join key, which spreads a high-volume pair of numbers across tasks and limits
    comparisons to calls close in time. The time bounds let Spark evict state for calls that can no longer match.
    """
    missed_bucket = to_time_bucket("missed_at", within_seconds)
    missed = (
        _decode_distinct_calls(messages, col("duration") == 0, "-?0")
        .toDF("caller", "callee", "missed_at")
        .withColumn("slot", explode(array(missed_bucket, missed_bucket + 1)))
    )
    answered = (
        _decode_distinct_calls(messages, col("duration") > 0, "[1-9]")
        .toDF("callee", "caller", "returned_at")
        .withColumn("slot", to_time_bucket("returned_at", within_seconds))
    )
    return (
        missed.join(answered, ["caller", "callee", "slot"])
        .filter(
            f"returned_at > missed_at AND returned_at <= missed_at + INTERVAL {within_seconds:d} SECONDS"
        )
        .select("caller", "callee", "missed_at", "returned_at")
    )


def _decode_distinct_calls(
    messages: DataFrame, condition: Column, duration_prefix_regex: str
) -> DataFrame:
    """Return the distinct on-time calls that match `condition`.

    Bodies are prefiltered by a regex on the duration, so the two sides of the join don't both parse every call.
    Each Arrow batch is deduplicated first; Spark's deduplication would shuffle all copies of a call to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    candidates = messages.filter(
        col("body")
        .cast("string")
        .rlike(rf"""duration["']\s*:\s*{duration_prefix_regex}|\\u00[67]""")
    )
    calls = decode_records_of_type(
        candidates,
        CALL,
        ["eventdate", "fromnumber", "tonumber", "duration"],
        keep=["enqueuedtime"],
    )
    on_time_calls = calls.filter(has_two_parties() & condition & is_on_time()).select(
        "fromnumber", "tonumber", "eventdate"
    )
    return with_event_time_watermark(
        on_time_calls.mapInArrow(deduplicate_batches, on_time_calls.schema)
    ).dropDuplicates()


def run_returned_calls(
    spark: SparkSession,
    consumer: Consumer,
    store: DocumentStore,
    stragglers: DocumentStore | None = None,
) -> StreamingQuery:
    """Append each matched pair to `store` as soon as both of its calls have arrived."""
    return append_results(
        consumer, match_returns(consumer.messages(spark)), store, stragglers
    )


def returned_call_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its missed calls paired with their callbacks."""
    return replay_in_append_mode(spark, data_dir, match_returns)
