"""Message-level reconciliation of the archive against the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, sha2, unhex, when

from celltally.functions.times import hour_start
from celltally.sources.archive import load_stored_archive
from celltally.sources.tables import read_table


def compare_with_archive(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Count messages by hour, partition and status: 'same', 'differs', 'feed_only' or 'capture_only'.

    Bodies are compared by SHA-256 digest, so only 32 bytes per body are shuffled.
    """
    message_key = ["partitionid", "sequencenumber"]
    digest = unhex(sha2("body", 256)).alias("digest")
    hour_aggs = [
        F.min("feed_hour").alias("feed_hour"),
        F.min("folder_hour").alias("folder_hour"),
    ]
    in_feed = col("feed_hour").isNotNull()
    in_archive = col("folder_hour").isNotNull()
    status = (
        when(~in_archive, "feed_only")
        .when(~in_feed, "capture_only")
        .when(col("agree"), "same")
    )
    return (
        feed.select(*message_key, digest, hour_start("enqueuedtime").alias("feed_hour"))
        .unionByName(
            archive.select(*message_key, digest, "folder_hour"),
            allowMissingColumns=True,
        )
        .groupBy(*message_key, "digest")
        .agg(*hour_aggs)
        .groupBy(*message_key)
        .agg(*hour_aggs, bool_or(in_feed & in_archive).alias("agree"))
        .groupBy(
            coalesce("feed_hour", "folder_hour").alias("hour_start"),
            "partitionid",
            status.otherwise("differs").alias("status"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("sequencenumber").alias("first_sequence"),
            F.max("sequencenumber").alias("last_sequence"),
        )
    )


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compare_with_archive` on the data in `data_dir`."""
    return compare_with_archive(
        read_table(spark, data_dir, "cdr_feed"),
        load_stored_archive(spark, data_dir).read(),
    )
