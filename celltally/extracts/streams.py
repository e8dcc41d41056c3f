"""Small streaming queries over a stored feed that also serve as examples for writing custom queries."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from celltally.functions.records import CALL
from celltally.functions.times import event_window
from celltally.operators.decode import decode_records_of_type
from celltally.operators.views import query_messages
from celltally.sinks.documents import DocumentStore
from celltally.sinks.live import build_aggregate_view_writer
from celltally.sources.feed import replay
from celltally.sources.tables import read_table
from celltally.streaming.consumption import run_consumption
from celltally.streaming.lateness import aggregate_finalized_windows
from celltally.streaming.replays import replay_in_append_mode

TRAFFIC_BY_TYPE_SQL = """
SELECT billingtype, count(*) AS event_count, sum(duration) AS total_duration, sum(bytes) AS total_bytes
FROM records
GROUP BY billingtype
"""


def record_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records to a JSON document store and read them back."""
    consumer, output_dir = replay(spark, data_dir, "documents")
    store = DocumentStore(output_dir)
    consumer.run(
        store.append(consumer.records(spark, keep=["partitionid", "sequencenumber"]))
    ).awaitTermination()
    return store.read(spark)


def live_sql_totals(
    spark: SparkSession, data_dir: str, sql: str = TRAFFIC_BY_TYPE_SQL
) -> DataFrame:
    """Run a streaming SQL aggregation over the `records` view, maintaining the result in the `live_answer` view."""
    consumer, output_dir = replay(spark, data_dir, "live-sql")
    result = query_messages(sql, consumer.messages(spark))
    consumer.run(
        build_aggregate_view_writer(result, "live_answer", output_dir)
    ).awaitTermination()
    return spark.table("live_answer")


def catch_up_consumption(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Report what a consumer reads when launched in the feed's last second with a start position `lookback` earlier."""
    (max_enqueued_seconds,) = (
        read_table(spark, data_dir, "cdr_feed")
        .agg(unix_seconds(F.max("enqueuedtime")))
        .first()
    )
    consumer, output_dir = replay(spark, data_dir, "catch-up")
    catch_up_consumer = replace(
        consumer,
        start=lookback,
        launched_at=datetime.fromtimestamp(max_enqueued_seconds or 0, UTC),
    )
    run_consumption(spark, catch_up_consumer, output_dir).awaitTermination()
    return spark.table("consumption")


def finished_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count network-wide calls per ten-minute window, returning only windows finalized by the watermark."""

    def count_by_window(calls: DataFrame) -> DataFrame:
        return (
            calls.groupBy(event_window())
            .count()
            .selectExpr("window.start AS window_from", "count AS calls")
        )

    def count_calls(messages: DataFrame) -> DataFrame:
        return aggregate_finalized_windows(
            decode_records_of_type(messages, CALL, ["eventdate"]), count_by_window
        )

    return replay_in_append_mode(spark, data_dir, count_calls)
