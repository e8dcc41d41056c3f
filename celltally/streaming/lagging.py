"""Streaming jobs for a broker with lagging partitions, where enqueue order holds only within a partition.

Spark's watermark follows the fastest partition and would drop late data from the others. These jobs track each
partition's latest enqueue time instead. The minimum of those is the low watermark, up to which the feed is complete.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.times import LATENESS_SECONDS, WINDOW_SECONDS, to_time_bucket
from celltally.operators.decode import decode_records
from celltally.schemas import MESSAGE_SCHEMA
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.keyed import KeyedTable
from celltally.sources.feed import Consumer, Feed
from celltally.storage import Storage, cached

# Latest enqueue time per tracked partition, in microseconds; None until the partition's first message.
PartitionProgress = Mapping[str, int | None]

_WINDOW_KEYS = ["window_from", "towerid"]


def run_complete_counts(
    spark: SparkSession,
    consumer: Consumer,
    partitions: Sequence[str],
    path: str,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Count messages per tower and ten-minute window, waiting for the slowest of `partitions`.

    A window's deadline is `lateness_seconds` after its end. Its counts are appended to `path/finished` in the first
    micro-batch where every partition has passed the deadline; until then they are in the keyed table `path/open`.
    Uncounted messages go to the side output `path/aside` with a `status`: `undated`, or `late` if enqueued at or after
    the deadline. A message from an untracked partition is also `late` if its window is already finalized.
    """
    finalized_log = MicroBatchLog(spark, f"{path}/finished")
    side_output = MicroBatchLog(spark, f"{path}/aside")
    open_windows = KeyedTable(spark, f"{path}/open")
    envelope_columns = [name for name in MESSAGE_SCHEMA.names if name != "body"]
    messages = consumer.messages(spark).withColumn("raw", col("body"))
    records = decode_records(
        messages, ["eventdate", "towerid"], keep=[*envelope_columns, "raw"]
    ).select(
        *envelope_columns,
        col("raw").alias("body"),
        timestamp_seconds(
            to_time_bucket("eventdate", WINDOW_SECONDS) * WINDOW_SECONDS
        ).alias("window_from"),
        "towerid",
    )
    deadline = col("window_from") + lit(
        timedelta(seconds=WINDOW_SECONDS + lateness_seconds)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if open_windows.has_applied(batch_id):
            return
        prior_progress = open_windows.note() or {}
        is_late = (col("enqueuedtime") >= deadline) | _is_complete(
            deadline, prior_progress
        )
        status = when(col("window_from").isNull(), "undated").when(is_late, "late")
        classified = batch_df.withColumns(
            {"status": status, "body": when(status.isNotNull(), col("body"))}
        )
        increments = classified.filter("status IS NULL").select(
            *_WINDOW_KEYS, lit(1).cast("long").alias("messages")
        )
        counts = (
            increments.union(open_windows.read(increments.schema))
            .groupBy(*_WINDOW_KEYS)
            .agg(F.sum("messages").alias("messages"))
        )
        with cached(classified), cached(counts):
            progress = _advance_progress(prior_progress, classified, partitions)
            is_final = _is_complete(deadline, progress)
            side_output.append(classified.filter("status IS NOT NULL"), batch_id)
            finalized_log.append(
                counts.filter(is_final).withColumn("finished_in", lit(batch_id + 1)),
                batch_id,
            )
            open_windows.replace(counts.filter(~is_final), batch_id, note=progress)

    return consumer.run(records.writeStream.foreachBatch(process_batch))


def read_message_status_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return message counts per `status`, window and tower across all outputs of `run_complete_counts`."""
    status_counts = (
        MicroBatchLog(spark, f"{path}/aside")
        .read()
        .groupBy("status", *_WINDOW_KEYS)
        .agg(count("*").alias("messages")),
        KeyedTable(spark, f"{path}/open").read().withColumn("status", lit("open")),
        MicroBatchLog(spark, f"{path}/finished")
        .read()
        .withColumn("status", lit("finished")),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), status_counts
    )


def run_aligned_feed(
    spark: SparkSession, consumer: Consumer, partitions: Sequence[str], path: str
) -> StreamingQuery:
    """Relay the feed to `load_aligned_feed(path)`, buffering messages until all `partitions` reach their enqueue time.

    Output micro-batches are in enqueue order, so downstream jobs produce the same results as without any lag. A
    buffered message is written once, and reread only by the micro-batches that release part of its directory.
    """
    storage = Storage(spark)
    output_log = MicroBatchLog(spark, path)
    state_path = f"{consumer.checkpoint}/held.json"
    enqueue_micros = unix_micros("enqueuedtime")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = storage.read_json(
            state_path, {"delivery": None, "progress": {}, "held": {}}
        )
        if state["delivery"] == batch_id:
            return
        with cached(batch_df):
            progress, buffers = (
                _advance_progress(state["progress"], batch_df, partitions),
                state["held"],
            )
            watermark = _get_low_watermark(progress)
            is_ready = _is_complete(col("enqueuedtime"), progress)
            ready_folders = [
                folder
                for folder, (min_time, _) in buffers.items()
                if watermark is not None and min_time <= watermark
            ]
            pending = spark.read.schema(MESSAGE_SCHEMA).parquet(*ready_folders)
            pending = pending.filter(
                ~_is_complete(col("enqueuedtime"), state["progress"])
            )
            output_log.append(batch_df.unionByName(pending).filter(is_ready), batch_id)

            time_range = list(
                batch_df.filter(~is_ready)
                .agg(F.min(enqueue_micros), F.max(enqueue_micros))
                .first()
            )
            if None not in time_range:
                folder = storage.new_folder(consumer.checkpoint, "held")
                batch_df.filter(~is_ready).write.parquet(folder)
                buffers[folder] = time_range
        drained_folders = [
            folder for folder in ready_folders if buffers[folder][1] <= watermark
        ]
        buffers = {
            folder: time_range
            for folder, time_range in buffers.items()
            if folder not in drained_folders
        }
        storage.write_json(
            state_path, {"delivery": batch_id, "progress": progress, "held": buffers}
        )
        for folder in drained_folders:
            storage.release(folder)

    return consumer.run(
        consumer.messages(spark).writeStream.foreachBatch(process_batch)
    )


def load_aligned_feed(path: str) -> Feed:
    """Return the feed written by `run_aligned_feed`."""
    return Feed(f"{path}/delivery=*")


def _advance_progress(
    prior_progress: PartitionProgress, messages: DataFrame, partitions: Sequence[str]
) -> PartitionProgress:
    """Return the updated progress. Newly tracked partitions start at the low watermark, so it never regresses."""
    tracked_messages = messages.filter(col("partitionid").isin(list(partitions)))
    latest = dict(
        tracked_messages.groupBy("partitionid")
        .agg(unix_micros(F.max("enqueuedtime")))
        .collect()
    )
    watermark = _get_low_watermark(prior_progress)
    return {
        partition: max(
            {watermark, prior_progress.get(partition), latest.get(partition)} - {None},
            default=None,
        )
        for partition in partitions
    }


def _get_low_watermark(progress: PartitionProgress) -> int | None:
    return None if None in progress.values() else min(progress.values(), default=None)


def _is_complete(timestamp: Column, progress: PartitionProgress) -> Column:
    watermark = _get_low_watermark(progress)
    return (
        lit(False)
        if watermark is None
        else timestamp <= timestamp_micros(lit(watermark))
    )
