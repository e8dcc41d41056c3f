"""Flag numbers that send SMS to many distinct recipients within a ten-minute window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import SMS, is_non_empty
from celltally.functions.times import event_window
from celltally.operators.decode import decode_records_of_type
from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import Consumer
from celltally.streaming.lateness import filter_on_time_records
from celltally.streaming.replays import replay_in_append_mode
from celltally.streaming.stragglers import append_results

MIN_RECIPIENTS = 5


def find_bursts(messages: DataFrame, min_recipients: int = MIN_RECIPIENTS) -> DataFrame:
    """Return the senders and windows with at least `min_recipients` distinct recipients, using an exact count.

    Aggregation runs in two stages: by sender and recipient, then by sender. This avoids skew by distributing an SMS
    gateway's recipients across all tasks instead of collecting them in a single set.
    """
    sms_records = decode_records_of_type(
        messages, SMS, ["eventdate", "fromnumber", "tonumber"], keep=["enqueuedtime"]
    )
    return (
        filter_on_time_records(
            sms_records.filter(is_non_empty("fromnumber") & is_non_empty("tonumber"))
        )
        .groupBy(event_window(), "fromnumber", "tonumber")
        .agg(count("*").alias("texts"))
        .groupBy("window", "fromnumber")
        .agg(count("*").alias("recipients"), F.sum("texts").alias("texts"))
        .filter(col("recipients") >= min_recipients)
        .select(
            "fromnumber",
            col("window.start").alias("window_from"),
            "recipients",
            "texts",
        )
    )


def run_sms_bursts(
    spark: SparkSession,
    consumer: Consumer,
    store: DocumentStore,
    min_recipients: int = MIN_RECIPIENTS,
    stragglers: DocumentStore | None = None,
) -> StreamingQuery:
    """Append an alert for each burst once its window is finalized."""
    return append_results(
        consumer,
        find_bursts(consumer.messages(spark), min_recipients),
        store,
        stragglers,
    )


def sms_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its SMS burst alerts."""
    return replay_in_append_mode(spark, data_dir, find_bursts)
