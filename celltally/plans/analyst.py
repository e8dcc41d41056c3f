"""Run ad hoc SQL queries against the decoded archive and the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from celltally.operators.decode import decode_records
from celltally.operators.enrich import LookupTables
from celltally.operators.summaries import BILLING_FIELDS, build_subscriber_summary
from celltally.operators.views import register_views, query_messages
from celltally.sources.archive import Archive, load_stored_archive
from celltally.sources.tables import read_tables

# The lookup tables contain duplicate keys, so each is deduplicated before the join. The subscriber table can be too
# large to broadcast, so it is joined after aggregating by number, which removes the skew caused by gateways.
DATA_USE_BY_CITY_AND_CATEGORY = """
WITH per_number AS (
    SELECT t.city, w.category, r.fromnumber, count(*) AS records, count(o.uri) AS offer_records, sum(r.bytes) AS bytes
    FROM records r
    LEFT JOIN (SELECT towerid, min(city) AS city FROM towers GROUP BY towerid) t ON r.towerid = t.towerid
    LEFT JOIN (SELECT uri, min(category) AS category FROM websites GROUP BY uri) w ON r.uri = w.uri
    LEFT JOIN (SELECT DISTINCT uri FROM offers) o ON r.uri = o.uri
    WHERE r.billingtype = 'data'
    GROUP BY t.city, w.category, r.fromnumber
)
SELECT city, category,
       sum(records) AS records,
       sum(offer_records) AS offer_records,
       count(subscribernumber) AS listed_subscribers,
       sum(bytes) / 1024 AS mb
FROM per_number
LEFT JOIN (SELECT DISTINCT subscribernumber FROM subscribers) ON fromnumber = subscribernumber
GROUP BY city, category
"""

BILLED_DATA_BY_OFFER = """
SELECT folder_hour AS hour_start, dataoffer AS offer,
       count(DISTINCT subscribernumber) AS users, sum(mb) AS mb, sum(uricost) AS billed
FROM billing_summary
WHERE billingtype = 'data'
GROUP BY folder_hour, dataoffer
"""


def run_query(
    spark: SparkSession, archive: Archive, lookups: LookupTables, query: str
) -> DataFrame:
    """Run Spark SQL over the views `records`, `billing_summary`, `towers`, `subscribers`, `websites` and `offers`.

    The first two include the `folder_hour` of their source messages. The views stay registered for later queries.
    """
    messages = archive.read()
    billing_records = decode_records(messages, BILLING_FIELDS, keep=["folder_hour"])
    summary = build_subscriber_summary(
        billing_records, lookups.subscribers, lookups.offers, periods=["folder_hour"]
    )
    register_views(billing_summary=summary, **lookups._asdict())
    return query_messages(query, messages, keep=["folder_hour"])


def site_category_usage(
    spark: SparkSession, data_dir: str, query: str = DATA_USE_BY_CITY_AND_CATEGORY
) -> DataFrame:
    """Run `query` against the archive in `data_dir`. By default, report data usage by city and site category."""
    return run_query(
        spark,
        load_stored_archive(spark, data_dir),
        LookupTables(*read_tables(spark, data_dir, *LookupTables._fields)),
        query,
    )


def billed_data_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed data volume and cost per hour and offer."""
    return site_category_usage(spark, data_dir, BILLED_DATA_BY_OFFER)
