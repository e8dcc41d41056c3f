"""Maintain running traffic totals per data plan, using a subscriber table that is republished while the job runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from celltally.operators.enrich import get_min_value_per_key
from celltally.operators.skew import join_lookup, filter_by_keys
from celltally.sinks.keyed import KeyedTable
from celltally.sources.feed import Consumer
from celltally.storage import cached


def publish_plans(subscribers: DataFrame, path: str) -> int:
    """Atomically publish the subscribers' plans as the next version at `path`, and return the version number."""
    table = KeyedTable(subscribers.sparkSession, path)
    version = (table.version() or 0) + 1
    plans = get_min_value_per_key(subscribers, "subscribernumber", "dataplan")
    table.replace(plans.toDF("fromnumber", "dataplan").orderBy("fromnumber"), version)
    return version


def run_plan_traffic(
    spark: SparkSession, consumer: Consumer, plans_path: str, totals_path: str
) -> StreamingQuery:
    """Maintain event and byte totals per lookup version and data plan in the table at `totals_path`.

    Each micro-batch uses the snapshot that is current when it starts, and is never restated. The lookup table is
    filtered to the micro-batch's numbers during the scan.
    """
    plans_table = KeyedTable(spark, plans_path)
    totals_table = KeyedTable(spark, totals_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals_table.has_applied(batch_id):
            return
        version, plans = plans_table.snapshot()
        traffic_by_number = batch_df.groupBy("fromnumber").agg(
            count("*").alias("event_count"), F.sum("bytes").alias("total_bytes")
        )
        with cached(traffic_by_number):
            increments = join_lookup(
                traffic_by_number,
                filter_by_keys(plans, traffic_by_number.select("fromnumber")),
                "fromnumber",
            ).select(
                lit(version).alias("list_version"),
                "dataplan",
                "event_count",
                "total_bytes",
            )
            updated_totals = (
                increments.unionByName(totals_table.read(increments.schema))
                .groupBy("list_version", "dataplan")
                .agg(
                    F.sum("event_count").alias("event_count"),
                    F.sum("total_bytes").alias("total_bytes"),
                )
            )
            totals_table.replace(updated_totals, batch_id)

    return consumer.run(
        consumer.records(spark, ["fromnumber", "bytes"]).writeStream.foreachBatch(
            process_batch
        )
    )
