"""Maintain one current profile per subscriber, with usage totals and the last known tower."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import (
    has_time,
    has_tower,
    is_non_empty,
    build_usage_aggregates,
)
from celltally.sinks.live import build_aggregate_view_writer
from celltally.sources.feed import Consumer, replay

_FIELDS = ("fromnumber", "eventdate", "towerid", "billingtype", "duration", "bytes")


def build_profiles(records: DataFrame) -> DataFrame:
    """Aggregate usage per number. The last tower is chosen by event time, so late data never overwrites newer data."""
    return (
        records.filter(is_non_empty("fromnumber") & has_time())
        .groupBy("fromnumber")
        .agg(
            *build_usage_aggregates(),
            F.min("eventdate").alias("first_seen"),
            F.max("eventdate").alias("last_seen"),
            F.max(when(has_tower(), struct("eventdate", "towerid")))["towerid"].alias(
                "last_tower"
            ),
        )
    )


def run_profiles(
    spark: SparkSession, consumer: Consumer, path: str, view: str = "profiles"
) -> StreamingQuery:
    """Upsert the profiles changed by each micro-batch into the keyed table at `path`."""
    return consumer.run(
        build_aggregate_view_writer(
            build_profiles(consumer.records(spark, _FIELDS)), view, path, ["fromnumber"]
        )
    )


def subscriber_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return the final profiles."""
    consumer, output = replay(spark, data_dir, "profiles")
    run_profiles(spark, consumer, output).awaitTermination()
    return spark.table("profiles")
