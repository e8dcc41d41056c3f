"""Real-time load metrics per tower."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import is_non_empty, positive, sum_or_zero
from celltally.functions.times import WINDOW_SECONDS, event_window
from celltally.operators.decode import decode_records
from celltally.sinks.documents import DocumentStore
from celltally.sinks.live import build_aggregate_view_writer
from celltally.sources.feed import Consumer, replay
from celltally.streaming.lateness import (
    filter_on_time_records,
    with_retention_watermark,
)
from celltally.streaming.replays import replay_in_append_mode
from celltally.streaming.stragglers import append_results

# The sketch retains the 2^12 smallest hashes: at most 32 KiB per tower and hour, with a standard error of about 1.6%.
_HLL_PRECISION = 12


def sliding_load(
    messages: DataFrame, window_seconds: int = WINDOW_SECONDS, slide_seconds: int = 60
) -> DataFrame:
    """Count on-time events and sum their bytes per tower over sliding windows."""
    return (
        filter_on_time_records(
            decode_records(
                messages, ["eventdate", "towerid", "bytes"], keep=["enqueuedtime"]
            )
        )
        .groupBy("towerid", event_window(window_seconds, slide_seconds))
        .agg(
            count("*").alias("event_count"),
            sum_or_zero(positive("bytes")).alias("total_bytes"),
        )
        .select(
            "towerid",
            col("window.start").alias("window_from"),
            "event_count",
            "total_bytes",
        )
    )


def run_sliding_load(
    spark: SparkSession,
    consumer: Consumer,
    store: DocumentStore,
    stragglers: DocumentStore | None = None,
) -> StreamingQuery:
    """Every minute, append each tower's load for the most recently finalized ten-minute window."""
    return append_results(
        consumer, sliding_load(consumer.messages(spark)), store, stragglers
    )


def run_tower_callers(
    spark: SparkSession,
    consumer: Consumer,
    path: str,
    view: str = "tower_callers",
    retention_days: int | None = None,
) -> StreamingQuery:
    """Maintain an approximate count of distinct callers per tower and enqueue hour, queryable as `view`.

    A theta sketch is unaffected by input order or duplicates. Messages are counted regardless of partition lag, unless
    `retention_days` is set, in which case sketches for older hours are evicted and their messages are ignored.
    """
    records = consumer.records(spark, ["towerid", "fromnumber"], keep=["enqueuedtime"])
    estimates = (
        with_retention_watermark(
            records.filter(is_non_empty("fromnumber")), retention_days
        )
        .groupBy("towerid", window("enqueuedtime", "1 hour"))
        .agg(
            count("*").alias("event_count"),
            theta_sketch_estimate(theta_sketch_agg("fromnumber", _HLL_PRECISION)).alias(
                "callers"
            ),
        )
        .select(
            "towerid", col("window.start").alias("hour_start"), "event_count", "callers"
        )
    )
    return consumer.run(
        build_aggregate_view_writer(estimates, view, path, ["towerid", "hour_start"])
    )


def sliding_tower_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return the tower load for its finalized sliding windows."""
    return replay_in_append_mode(spark, data_dir, sliding_load)


def hourly_tower_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return the final distinct caller estimates."""
    consumer, output_path = replay(spark, data_dir, "tower-callers")
    run_tower_callers(spark, consumer, output_path).awaitTermination()
    return spark.table("tower_callers")
