"""Hot path: enrich every record with its tower's name and location, and push it to a live dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally.operators.dashboard import build_dashboard_rows, parse_payloads
from celltally.schemas import TOWERS_SCHEMA
from celltally.sinks.push import push_rows, read_received_payloads
from celltally.sinks.receivers import PayloadSender, FolderReceiver
from celltally.sources.feed import Consumer, replay
from celltally.sources.lists import LookupSource, load_lookup_table
from celltally.sources.tables import read_table


def run_hot(
    spark: SparkSession, consumer: Consumer, towers: LookupSource, sender: PayloadSender
) -> StreamingQuery:
    """Start the dashboard stream. It fails on repeated receiver rejections and resumes from its checkpoint."""
    rows = build_dashboard_rows(
        consumer.records(spark), load_lookup_table(spark, towers, TOWERS_SCHEMA)
    )
    return consumer.run(push_rows(rows, sender))


def pushed_dashboard_rows(
    spark: SparkSession, data_dir: str, rows_per_request: int = 500
) -> DataFrame:
    """Push a stored feed to a directory in batched requests and return the received rows."""
    consumer, output = replay(spark, data_dir, "dashboard")
    receiver = FolderReceiver(output)
    towers = read_table(spark, data_dir, "towers")
    run_hot(
        spark, consumer, towers, PayloadSender(receiver, rows_per_request)
    ).awaitTermination()
    return parse_payloads(read_received_payloads(spark, receiver))
