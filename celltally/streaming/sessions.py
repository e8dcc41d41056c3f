"""Sessionize each subscriber's data records, and emit each session once it has ended.

Open sessions are held in Spark's state store, so a micro-batch updates only those of its own numbers. A session
reports its exact distinct site count, which is unbounded for a gateway. The state therefore holds a bounded-size
theta sketch, which is exact up to `2 ** SKETCH_BITS` sites. Visits are also appended to a log, which is read only to
compute exact counts for the rare sessions that exceed this limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    session_window,
    theta_sketch_agg,
    theta_sketch_estimate,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import DATA, is_non_empty, positive, sum_or_zero
from celltally.functions.times import LATENESS_SECONDS, is_on_time
from celltally.operators.decode import decode_records_of_type
from celltally.operators.skew import join_lookup, filter_by_keys
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import Consumer, replay
from celltally.storage import cached
from celltally.streaming.stragglers import write_results

SESSION_GAP_SECONDS = 600
SKETCH_BITS = 12

# Watermarks have millisecond precision. Scaling timestamps by 1000 gives them microsecond precision.
_TIME_SCALE_FACTOR = 1000


def run_sessions(
    spark: SparkSession,
    consumer: Consumer,
    path: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    stragglers: DocumentStore | None = None,
) -> StreamingQuery:
    """Append each session to the table at `path` once no on-time record can extend it, then evict its state."""
    session_log = MicroBatchLog(spark, path)
    visit_log = MicroBatchLog(spark, f"{consumer.checkpoint}/visits")
    fields = ["eventdate", "fromnumber", "uri", "bytes"]
    records = decode_records_of_type(
        consumer.messages(spark), DATA, fields, keep=["enqueuedtime"]
    )
    valid_records = records.filter(is_non_empty("fromnumber") & is_on_time())
    sessions = _sessionize_records(valid_records, gap_seconds)
    visits = valid_records.filter(col("uri").isNotNull()).select(
        "fromnumber", "eventdate", "uri"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_visits = batch_df.filter("uri IS NOT NULL").select(visits.columns)
            visit_log.append(batch_visits.sortWithinPartitions("fromnumber"), batch_id)
            session_log.append(
                _with_exact_site_counts(
                    batch_df.filter("uri IS NULL").select(sessions.columns), visit_log
                ),
                batch_id,
            )

    combined = sessions.unionByName(visits, allowMissingColumns=True)
    return write_results(
        consumer, combined, process_batch, stragglers, _TIME_SCALE_FACTOR
    )


def _sessionize_records(records: DataFrame, gap_seconds: int) -> DataFrame:
    # Prefix each URI because the sketch ignores empty strings.
    site_count = theta_sketch_estimate(
        theta_sketch_agg(concat(lit("/"), "uri"), SKETCH_BITS)
    )
    return (
        records.withColumn(
            "clock", timestamp_micros(unix_micros("eventdate") * _TIME_SCALE_FACTOR)
        )
        .withWatermark("clock", f"{LATENESS_SECONDS * _TIME_SCALE_FACTOR} seconds")
        .groupBy(
            "fromnumber",
            session_window("clock", f"{gap_seconds * _TIME_SCALE_FACTOR} seconds"),
        )
        .agg(
            F.min("eventdate").alias("first_event"),
            F.max("eventdate").alias("last_event"),
            count("*").alias("records"),
            site_count.alias("sites"),
            sum_or_zero(positive("bytes")).alias("total_bytes"),
        )
        .drop("session_window")
    )


def _with_exact_site_counts(sessions: DataFrame, visit_log: MicroBatchLog) -> DataFrame:
    is_estimated = col("sites") >= 2**SKETCH_BITS
    large_sessions = sessions.filter(is_estimated).drop("sites")
    if large_sessions.isEmpty():
        return sessions
    visits = join_lookup(
        filter_by_keys(visit_log.read(), large_sessions.select("fromnumber")),
        large_sessions,
        "fromnumber",
        "inner",
    )
    recounted = (
        visits.filter(col("eventdate").between(col("first_event"), col("last_event")))
        .groupBy(*large_sessions.columns)
        .agg(count_distinct("uri").alias("sites"))
    )
    return sessions.filter(~is_estimated).unionByName(recounted)


def finished_data_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return the sessions that ended within it."""
    consumer, output = replay(spark, data_dir, "sessions")
    run_sessions(spark, consumer, output).awaitTermination()
    return MicroBatchLog(spark, output).read()
