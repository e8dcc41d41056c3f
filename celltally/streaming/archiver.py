"""Archive the raw feed as Avro files in the hourly directories that billing reads."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    isnull,
    length,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import sum_or_zero
from celltally.functions.times import hour_path
from celltally.operators.layout import with_hour_keys
from celltally.schemas import HOUR_PARTITION_SCHEMA
from celltally.sources.archive import (
    AVRO_FORMAT,
    CDR_FEED,
    ENQUEUE_TIME_FORMAT,
    Archive,
    AvroArchive,
)
from celltally.sources.feed import Consumer, replay
from celltally.storage import Storage


def archive_batch(
    messages: DataFrame, root: str, batch_name: str, feed: str = CDR_FEED
) -> None:
    """Write messages to `YYYY/MM/DD/HH/<feed>/<partition>/<batch_name>/*.avro`, partitioned by enqueue hour.

    Each directory is staged and then renamed into place. An existing target comes from an earlier attempt at the
    same micro-batch and is kept, so retries are idempotent. Requires a file system with atomic renames.
    """
    storage = Storage(messages.sparkSession)
    # Reject IDs that Spark would treat as hidden directories or that would escape the archive root.
    is_valid_id = col("partitionid").rlike("^[^._/:][^/:]*$")
    partition = when(is_valid_id, col("partitionid")).otherwise(
        raise_error("a partition id can't name a folder")
    )
    rows = messages.select(
        concat_ws("/", hour_path("enqueuedtime"), lit(feed), partition).alias("folder"),
        "sequencenumber",
        date_format("enqueuedtime", ENQUEUE_TIME_FORMAT).alias("enqueuedtimeutc"),
        "enqueuedtime",
        "partitionkey",
        "body",
    )
    with storage.staging(root) as staging:
        rows.hint("rebalance", "folder").write.format(AVRO_FORMAT).partitionBy(
            "folder"
        ).save(staging)
        for staged_dir in storage.glob(f"{staging}/folder=*"):
            target = f"{root}/{unquote(staged_dir.path.rpartition('/folder=')[2])}/{batch_name}"
            if not storage.exists(target):
                storage.publish(staged_dir.path, target)


def run_archiver(
    spark: SparkSession, consumer: Consumer, root: str, feed: str = CDR_FEED
) -> StreamingQuery:
    """Archive every message with its body unmodified."""
    # Batch IDs restart with each new checkpoint, so prefix directory names with the consumer's identity.
    consumer_id = consumer.identity(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive_batch(batch_df, root, f"{consumer_id}-{batch_id:010d}", feed)

    return consumer.run(
        consumer.messages(spark).writeStream.foreachBatch(process_batch)
    )


def build_archive_inventory(archive: Archive) -> DataFrame:
    """Return message counts, body sizes and sequence number ranges per archived hour and partition."""
    aggregates = {
        "messages": count("*"),
        "null_bodies": count_if(isnull("body")),
        "body_bytes": sum_or_zero(length("body")),
        "first_sequence": F.min("sequencenumber"),
        "last_sequence": F.max("sequencenumber"),
    }
    totals = (
        archive.read()
        .groupBy("folder_hour", "partitionid")
        .agg(*(c.alias(name) for name, c in aggregates.items()))
    )
    return with_hour_keys(totals, "folder_hour").select(
        "hour_key",
        "partitionid",
        "hour_path",
        *HOUR_PARTITION_SCHEMA.names,
        *aggregates,
    )


def archived_feed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed into a new archive and return the archive's inventory."""
    consumer, root = replay(spark, data_dir, "archive")
    run_archiver(spark, consumer, root).awaitTermination()
    return build_archive_inventory(AvroArchive(spark, root))
