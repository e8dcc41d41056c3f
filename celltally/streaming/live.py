"""Expose the live feed as enriched records and as running totals per tower."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from celltally.operators.enrich import LookupTables, enrich, with_towers
from celltally.operators.skew import fits_broadcast, filter_by_keys
from celltally.operators.summaries import tower_traffic
from celltally.schemas import SUBSCRIBERS_SCHEMA, TOWERS_SCHEMA
from celltally.sinks.documents import DocumentStore
from celltally.sinks.live import build_append_view_writer, build_aggregate_view_writer
from celltally.sources.feed import Consumer, replay
from celltally.sources.lists import (
    LookupSource,
    load_lookup_table,
    materialize_lookup_table,
    read_lookup_table,
)
from celltally.sources.tables import TABLE_SCHEMAS, read_table
from celltally.storage import cached


def run_tower_traffic(
    spark: SparkSession,
    consumer: Consumer,
    towers: LookupSource,
    path: str,
    view: str = "tower_traffic",
) -> StreamingQuery:
    """Maintain byte and event totals per tower name in `view`. State is one row per name in the lookup table."""
    totals = tower_traffic(
        consumer.records(spark, ["towerId", "bytes"]),
        load_lookup_table(spark, towers, TOWERS_SCHEMA),
    )
    return consumer.run(build_aggregate_view_writer(totals, view, path))


def run_event_view(
    spark: SparkSession,
    consumer: Consumer,
    towers: LookupSource,
    path: str,
    view: str = "live_events",
) -> StreamingQuery:
    """Expose all records received so far, enriched with tower details, as `view`."""
    events = with_towers(
        consumer.records(spark), load_lookup_table(spark, towers, TOWERS_SCHEMA)
    )
    return consumer.run(build_append_view_writer(events, view, path))


def run_enrichment(
    spark: SparkSession, consumer: Consumer, lookup_dir: str, store: DocumentStore
) -> StreamingQuery:
    """Enrich each incoming record with tower, subscriber, website and offer details, and append it to `store`.

    A subscriber table too large to broadcast is filtered to each micro-batch's numbers before the shuffle.
    """

    def sort_by_number(subscribers: DataFrame) -> DataFrame:
        return subscribers.sortWithinPartitions("subscribernumber")

    all_subscribers = materialize_lookup_table(
        spark,
        f"{lookup_dir}/subscribers.json",
        SUBSCRIBERS_SCHEMA,
        sort_by_number,
        consumer.checkpoint,
    )
    towers, websites, offers = (
        read_lookup_table(spark, f"{lookup_dir}/{name}.json", TABLE_SCHEMAS[name])
        for name in ("towers", "websites", "offers")
    )
    can_broadcast = fits_broadcast(all_subscribers)

    def enrich_records(records: DataFrame, subscribers: DataFrame) -> DataFrame:
        enriched = enrich(records, LookupTables(towers, subscribers, websites, offers))
        return enriched.toDF(*(name.lower() for name in enriched.columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if can_broadcast:
            store.append_delivery(enrich_records(batch_df, all_subscribers), batch_id)
            return
        with cached(batch_df):
            callers = filter_by_keys(
                all_subscribers,
                batch_df.select(col("fromnumber").alias("subscribernumber")),
            )
            store.append_delivery(enrich_records(batch_df, callers), batch_id)

    stream = consumer.records(spark)
    store.declare(spark, enrich_records(stream, all_subscribers).schema)
    return consumer.run(stream.writeStream.foreachBatch(process_batch))


def running_tower_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return the final totals per tower name."""
    consumer, output = replay(spark, data_dir, "tower-traffic")
    run_tower_traffic(
        spark, consumer, read_table(spark, data_dir, "towers"), output
    ).awaitTermination()
    return spark.table("tower_traffic")
