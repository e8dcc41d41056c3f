"""Run analysts' windowed SQL queries over the live feed and the lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.times import LATENESS_SECONDS, is_on_time
from celltally.operators.enrich import LookupTables
from celltally.operators.views import register_views, query_messages
from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import Consumer, replay
from celltally.sources.tables import read_tables
from celltally.streaming.lateness import with_event_time_watermark

# Pre-aggregate before the lookup joins, so that a high-volume gateway number doesn't skew the subscriber join.
DATA_USE_PER_WINDOW = """
WITH per_number AS (
    SELECT window, towerid, fromnumber, uri, count(*) AS records, sum(bytes) AS bytes
    FROM records
    WHERE billingtype = 'data' AND timely
    GROUP BY window(eventdate, '600 seconds'), towerid, fromnumber, uri
)
SELECT window.start AS window_from, city, dataplan, category, offer, sum(records) AS records, sum(bytes) / 1024 AS mb
FROM per_number r
LEFT JOIN towers t ON r.towerid = t.towerid
LEFT JOIN subscribers s ON r.fromnumber = s.subscribernumber
LEFT JOIN websites w ON r.uri = w.uri
LEFT JOIN offers o ON r.uri = o.uri
GROUP BY window, city, dataplan, category, offer
"""


def run_live_sql(
    spark: SparkSession,
    consumer: Consumer,
    lookups: LookupTables,
    query: str,
    store: DocumentStore,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append the final rows of a query over `records`, `towers`, `subscribers`, `websites` and `offers` to a store.

    `records` is the decoded feed, with each message's `partitionid`, `sequencenumber` and `enqueuedtime`. A window on
    `eventdate` is written once, and evicted, when the latest counted record is `lateness_seconds` past its end.

    Predicates on `eventdate` itself don't stop a record from advancing the watermark. To guard against tower clock
    skew, filter on `timely`, which is true if a record was enqueued within `lateness_seconds` after its event time.
    Spark treats timestamps before 1970 as late.
    """

    def add_watermark(records: DataFrame) -> DataFrame:
        return with_event_time_watermark(
            records.withColumn("timely", is_on_time(lateness_seconds)), lateness_seconds
        )

    register_views(**lookups._asdict())
    envelope_columns = ["partitionid", "sequencenumber", "enqueuedtime"]
    result = query_messages(
        query,
        consumer.messages(spark),
        envelope_columns,
        add_watermark,
        needs=["eventDate"],
    )
    return consumer.run(store.append(result))


def live_data_use_windows(
    spark: SparkSession, data_dir: str, query: str = DATA_USE_PER_WINDOW
) -> DataFrame:
    """Return a query's finalized windows for a stored feed (default: data usage by city, plan, category and offer)."""
    consumer, output = replay(spark, data_dir, "live-windows")
    lookups = LookupTables(*read_tables(spark, data_dir, *LookupTables._fields))
    store = DocumentStore(output, "parquet")
    run_live_sql(spark, consumer, lookups, query, store).awaitTermination()
    return store.read(spark)
