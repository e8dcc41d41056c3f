"""Reconcile near-real-time call totals with billed totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celltally.functions.records import CALL, sum_or_zero
from celltally.functions.times import hour_start
from celltally.operators.decode import decode_records_of_type
from celltally.operators.enrich import with_listing_count, repeated_subscribers
from celltally.operators.skew import join_lookup
from celltally.sources.archive import load_stored_archive
from celltally.sources.tables import read_tables


def find_call_mismatches(
    feed: DataFrame, archived: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return the hours and numbers whose call duration differs between feed and archive, for hours present in both.

    The warm path (feed) groups calls by event hour, while the cold path (archive) groups them by archive hour.
    """
    warm_calls = decode_records_of_type(
        feed, CALL, ["fromnumber", "duration", "eventdate"]
    ).select(
        hour_start("eventdate").alias("hour_start"),
        "fromnumber",
        col("duration").alias("warm"),
    )
    cold_calls = decode_records_of_type(
        archived, CALL, ["fromnumber", "duration"], keep=["folder_hour"]
    ).select(
        col("folder_hour").alias("hour_start"),
        "fromnumber",
        col("duration").alias("cold"),
    )
    mismatches = (
        warm_calls.unionByName(cold_calls, allowMissingColumns=True)
        .groupBy("hour_start", "fromnumber")
        .agg(sum_or_zero("warm").alias("warm"), sum_or_zero("cold").alias("cold"))
        .filter("warm != cold")
    )
    feed_hours = feed.select(hour_start("enqueuedtime").alias("hour_start")).distinct()
    common_hours = feed_hours.join(
        archived.select(col("folder_hour").alias("hour_start")).distinct(), "hour_start"
    )
    listing_count = col("listings")
    return with_listing_count(
        join_lookup(mismatches, common_hours, "hour_start", "inner"),
        repeated_subscribers(subscribers),
    ).select(
        "hour_start",
        "fromnumber",
        (col("warm") * listing_count).alias("warm_duration"),
        (col("cold") * listing_count).alias("cold_duration"),
        ((col("cold") - col("warm")) * listing_count).alias("difference"),
    )


def warm_cold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_call_mismatches` on the feed and archive in `data_dir`."""
    feed, subscribers = read_tables(spark, data_dir, "cdr_feed", "subscribers")
    return find_call_mismatches(
        feed, load_stored_archive(spark, data_dir).read(), subscribers
    )
