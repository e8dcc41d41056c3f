"""Track consumption metrics per broker partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from celltally.sinks.live import build_aggregate_view_writer
from celltally.sources.feed import Consumer, replay


def run_consumption(
    spark: SparkSession, consumer: Consumer, path: str, view: str = "consumption"
) -> StreamingQuery:
    """Maintain the message count, sequence number range and data volume per partition in `view`."""
    totals = (
        consumer.records(spark, ["bytes"], keep=["partitionid", "sequencenumber"])
        .groupBy("partitionid")
        .agg(
            count("*").alias("messages"),
            F.min("sequencenumber").alias("first_sequence"),
            F.max("sequencenumber").alias("last_sequence"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
    return consumer.run(build_aggregate_view_writer(totals, view, path))


def partition_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return the consumption metrics per partition."""
    consumer, output = replay(spark, data_dir, "consumption")
    run_consumption(spark, consumer, output).awaitTermination()
    return spark.table("consumption")
