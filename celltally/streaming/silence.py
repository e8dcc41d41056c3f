"""Detect towers that stop sending messages and record when they resume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.times import to_time_bucket
from celltally.sinks.keyed import KeyedTable
from celltally.sources.feed import Consumer, replay
from celltally.storage import cached

INACTIVITY_TIMEOUT_SECONDS = 600


def get_activity_spans(heartbeats: DataFrame, seconds: int) -> DataFrame:
    """Return each tower's first and last enqueue time per time bucket.

    A gap longer than `seconds` cannot fit inside one bucket, so the messages in between can be ignored.
    """
    return heartbeats.groupBy(
        "partitionkey", to_time_bucket("enqueuedtime", seconds).alias("slot")
    ).agg(
        F.min("enqueuedtime").alias("first_heard"),
        F.max("enqueuedtime").alias("last_heard"),
    )


def find_inactivity_gaps(spans: DataFrame, seconds: int) -> DataFrame:
    """Return the inactivity gaps longer than `seconds`.

    `silent_until` is null for a gap that is still open as of the latest message from any tower.
    """
    resumed_at = lead("first_heard").over(
        Window.partitionBy("partitionkey").orderBy("slot")
    )
    gaps = spans.select(
        "partitionkey",
        col("last_heard").alias("silent_from"),
        resumed_at.alias("silent_until"),
    )
    gap_end = coalesce("silent_until", spans.agg(F.max("last_heard")).scalar())
    return gaps.filter(gap_end > col("silent_from") + lit(timedelta(seconds=seconds)))


def run_tower_silence(
    spark: SparkSession,
    consumer: Consumer,
    path: str,
    seconds: int = INACTIVITY_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Upsert each inactivity gap into the keyed table at `path` while it is open, and set its end time when it closes.

    Every message counts as a heartbeat from the tower in its partition key, so message bodies are never read.
    """
    gaps_table = KeyedTable(spark, path, ["partitionkey", "silent_from"])
    last_seen = KeyedTable(spark, f"{consumer.checkpoint}/last-heard")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if last_seen.has_applied(batch_id):
            return
        with cached(
            get_activity_spans(
                batch_df.unionByName(last_seen.read(batch_df.schema)), seconds
            )
        ) as spans:
            gaps_table.upsert(find_inactivity_gaps(spans, seconds), batch_id)
            last_seen.replace(
                spans.groupBy("partitionkey").agg(
                    F.max("last_heard").alias("enqueuedtime")
                ),
                batch_id,
            )

    heartbeats = (
        consumer.messages(spark)
        .filter(col("partitionkey").isNotNull())
        .select("partitionkey", "enqueuedtime")
    )
    return consumer.run(heartbeats.writeStream.foreachBatch(process_batch))


def tower_inactivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its tower inactivity gaps."""
    consumer, output_path = replay(spark, data_dir, "silence")
    run_tower_silence(spark, consumer, output_path).awaitTermination()
    return KeyedTable(spark, output_path).read()
