"""The warm path: ten-minute usage summaries, emitted shortly after each window ends."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import BILLABLE_TYPES, CALL
from celltally.functions.times import LATENESS_SECONDS, event_window, format_iso_millis
from celltally.operators.decode import (
    decode_records_of_type,
    decode_records,
    filter_by_billing_type,
)
from celltally.operators.enrich import repeated_subscribers
from celltally.operators.skew import fits_broadcast, filter_by_keys
from celltally.operators.summaries import (
    BILLING_FIELDS,
    CALL_FIELDS,
    CALL_WINDOW_KEYS,
    build_call_documents,
    call_windows,
    scale_duration_by_listings,
    price_usage,
    aggregate_usage,
)
from celltally.schemas import OFFERS_SCHEMA, SUBSCRIBERS_SCHEMA
from celltally.sinks.documents import DocumentStore
from celltally.sinks.live import build_aggregate_view_writer
from celltally.sources.feed import Consumer, replay
from celltally.sources.lists import (
    LookupSource,
    load_lookup_table,
    materialize_lookup_table,
)
from celltally.sources.tables import read_table
from celltally.storage import cached
from celltally.streaming.lateness import (
    aggregate_finalized_windows,
    filter_on_time_records,
)
from celltally.streaming.stragglers import append_results


def finalize_call_windows(
    records: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute `call_windows`, finalizing each window once the latest call is `lateness_seconds` past its end.

    Calls that arrive after their window is finalized are dropped.
    """
    return aggregate_finalized_windows(
        filter_by_billing_type(records, CALL), call_windows, lateness_seconds
    )


@contextmanager
def delivery_per_listing(
    windows: DataFrame, repeated: DataFrame
) -> Iterator[DataFrame]:
    """Apply `scale_duration_by_listings` to one micro-batch.

    A lookup table too large to broadcast is first filtered to the callers in the batch.
    """
    if fits_broadcast(repeated):
        yield scale_duration_by_listings(windows, repeated)
        return
    with cached(windows):
        yield scale_duration_by_listings(
            windows,
            filter_by_keys(
                repeated, windows.select(col("subscriberid").alias("fromnumber"))
            ),
        )


def run_warm(
    spark: SparkSession,
    consumer: Consumer,
    subscribers: LookupSource,
    store: DocumentStore,
    keep_keys: bool = False,
) -> StreamingQuery:
    """Append each finalized call window to a document store exactly once, even across restarts.

    `keep_keys` stores the window and tower with typed timestamps instead of the shared document schema. A single call
    dated far in the future advances the watermark and finalizes every earlier window, so use
    `run_warm_with_quarantine` wherever tower clocks are unreliable.
    """
    calls = decode_records_of_type(consumer.messages(spark), CALL, CALL_FIELDS)
    return _start_call_summary_query(consumer, calls, subscribers, store, keep_keys)


def run_warm_with_quarantine(
    spark: SparkSession,
    consumer: Consumer,
    subscribers: LookupSource,
    store: DocumentStore,
    quarantine_store: DocumentStore,
    keep_keys: bool = False,
    max_clock_skew: timedelta = timedelta(seconds=LATENESS_SECONDS),
) -> list[StreamingQuery]:
    """Like `run_warm`, but quarantine calls dated `max_clock_skew` or more after their enqueue time.

    A call that is ahead by less than the allowed lateness cannot finalize a window that is still in progress, so by
    default slightly fast clocks cause no data loss.
    """
    messages = consumer.messages(spark)
    is_future_dated = col("eventdate") >= col("enqueuedtime") + lit(max_clock_skew)
    valid_calls = decode_records_of_type(
        messages, CALL, CALL_FIELDS, keep=["enqueuedtime"]
    ).filter(~is_future_dated)
    quarantined_calls = decode_records_of_type(
        messages, CALL, keep=["partitionid", "sequencenumber", "enqueuedtime"]
    ).filter(is_future_dated)
    return [
        _start_call_summary_query(consumer, valid_calls, subscribers, store, keep_keys),
        consumer.run(quarantine_store.append(quarantined_calls), "dated-ahead"),
    ]


def _start_call_summary_query(
    consumer: Consumer,
    calls: DataFrame,
    subscribers: LookupSource,
    store: DocumentStore,
    keep_keys: bool,
) -> StreamingQuery:
    spark = calls.sparkSession
    windows = finalize_call_windows(calls)
    duplicate_subscribers = _load_duplicate_subscribers(spark, consumer, subscribers)

    def format_output(df: DataFrame) -> DataFrame:
        return df if keep_keys else build_call_documents(df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with delivery_per_listing(batch_df, duplicate_subscribers) as scaled_df:
            store.append_delivery(format_output(scaled_df), batch_id)

    if not store.takes_deliveries(
        spark, if_new=not fits_broadcast(duplicate_subscribers)
    ):
        return consumer.run(
            store.append(
                format_output(
                    scale_duration_by_listings(windows, duplicate_subscribers)
                )
            )
        )
    store.declare(spark, format_output(windows).schema)
    return consumer.run(windows.writeStream.foreachBatch(process_batch))


def run_open_windows(
    spark: SparkSession,
    consumer: Consumer,
    subscribers: LookupSource,
    path: str,
    view: str = "call_windows",
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the call totals of all windows, open or finalized, queryable as `view`.

    Late calls are always counted, unless `lateness_seconds` limits how long a window's state is retained.
    """
    records = decode_records_of_type(consumer.messages(spark), CALL, CALL_FIELDS)
    duplicate_subscribers = _load_duplicate_subscribers(spark, consumer, subscribers)
    windows = (
        call_windows(records)
        if lateness_seconds is None
        else finalize_call_windows(records, lateness_seconds)
    )
    view_df = windows.select(
        *CALL_WINDOW_KEYS,
        format_iso_millis("first_call").alias("windowstart"),
        format_iso_millis("last_call").alias("windowend"),
        "callduration",
    )
    transform_batch = partial(delivery_per_listing, repeated=duplicate_subscribers)
    return consumer.run(
        build_aggregate_view_writer(
            view_df, view, path, CALL_WINDOW_KEYS, transform_batch
        )
    )


def aggregate_usage_windows(messages: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate on-time records into call, SMS and priced data usage per window and subscriber."""
    billable = filter_by_billing_type(
        decode_records(messages, BILLING_FIELDS, keep=["enqueuedtime"]), *BILLABLE_TYPES
    )
    totals = aggregate_usage(filter_on_time_records(billable), event_window())
    return price_usage(
        totals.withColumn("listings", lit(1)), offers, keep=["window"]
    ).select(
        col("window.start").alias("window_from"),
        "billingtype",
        col("subscribernumber").alias("subscriberid"),
        "callednumber",
        "callduration",
        "smscount",
        "uri",
        "mb",
        "costpermb",
        "uricost",
        "dataoffer",
    )


def run_usage_summary(
    spark: SparkSession,
    consumer: Consumer,
    offers: LookupSource,
    store: DocumentStore,
    stragglers: DocumentStore | None = None,
) -> StreamingQuery:
    """Append each finalized window of call, SMS and data usage to a document store."""
    windows = aggregate_usage_windows(
        consumer.messages(spark), load_lookup_table(spark, offers, OFFERS_SCHEMA)
    )
    return append_results(consumer, windows, store, stragglers)


def _load_duplicate_subscribers(
    spark: SparkSession, consumer: Consumer, subscribers: LookupSource
) -> DataFrame:
    return materialize_lookup_table(
        spark,
        subscribers,
        SUBSCRIBERS_SCHEMA,
        repeated_subscribers,
        consumer.checkpoint,
    )


def finished_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its finalized call windows, including their key columns."""
    consumer, output_path = replay(spark, data_dir, "call-windows")
    subscribers = read_table(spark, data_dir, "subscribers")
    store = DocumentStore(output_path)
    run_warm(spark, consumer, subscribers, store, keep_keys=True).awaitTermination()
    return store.read(spark)


def guarded_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its finalized call windows, quarantining calls that would close them early."""
    consumer, output_path = replay(spark, data_dir, "guarded-windows")
    store = DocumentStore(f"{output_path}/windows")
    quarantine_store = DocumentStore(f"{output_path}/dated-ahead")
    subscribers = read_table(spark, data_dir, "subscribers")
    for query in run_warm_with_quarantine(
        spark, consumer, subscribers, store, quarantine_store, keep_keys=True
    ):
        query.awaitTermination()
    return store.read(spark)


def open_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return all its call windows, including those still open."""
    consumer, output_path = replay(spark, data_dir, "open-windows")
    run_open_windows(
        spark, consumer, read_table(spark, data_dir, "subscribers"), output_path
    ).awaitTermination()
    return spark.table("call_windows")


def finished_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its finalized call, SMS and data usage windows."""
    consumer, output_path = replay(spark, data_dir, "usage-windows")
    store = DocumentStore(output_path)
    run_usage_summary(
        spark, consumer, read_table(spark, data_dir, "offers"), store
    ).awaitTermination()
    return store.read(spark)
