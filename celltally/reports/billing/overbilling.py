"""Detect overbilling caused by duplicate records or by join fan-out from duplicate lookup keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from celltally.functions.records import (
    BILLABLE_TYPES,
    CALL,
    DATA,
    has_time,
    is_billing_type,
    coalesce_zero,
)
from celltally.operators.decode import decode_records, filter_by_billing_type
from celltally.operators.enrich import with_listing_count, repeated_subscribers
from celltally.operators.skew import join_lookup
from celltally.schemas import STORED_RECORD_SCHEMA
from celltally.sources.archive import load_stored_archive
from celltally.sources.tables import read_tables


def find_usage_discrepancies(
    records: DataFrame, subscribers: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the numbers and billing types whose true, received and billed units are not all equal.

    Units are seconds, SMS messages or bytes. True units exclude duplicate records and received units include them.
    Billed units also include join fan-out: a record counts once per subscriber row for its caller and per offer row
    for its site.
    """
    distinct_records = (
        filter_by_billing_type(records, *BILLABLE_TYPES)
        .groupBy(*STORED_RECORD_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )
    offer_counts = offers.groupBy("uri").agg(count("*").alias("offer_rows"))
    units = coalesce_zero(
        when(is_billing_type(CALL), col("duration"))
        .when(is_billing_type(DATA), col("bytes"))
        .otherwise(has_time().cast("int"))
    )
    received_units = units * col("copies")
    offer_fanout_units = received_units * coalesce(
        when(is_billing_type(DATA), col("offer_rows")), lit(1)
    )
    totals = (
        join_lookup(distinct_records, offer_counts, "uri")
        .groupBy("fromnumber", "billingtype")
        .agg(
            F.sum(units).alias("true_units"),
            F.sum(received_units).alias("received_units"),
            F.sum(offer_fanout_units).alias("offered"),
        )
    )
    billed_units = (col("offered") * col("listings")).alias("billed_units")
    return (
        with_listing_count(totals, repeated_subscribers(subscribers))
        .select(
            "fromnumber", "billingtype", "true_units", "received_units", billed_units
        )
        .filter("true_units != received_units OR received_units != billed_units")
    )


def overbilling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_usage_discrepancies` on the full archive in `data_dir`."""
    records = decode_records(load_stored_archive(spark, data_dir).read())
    return find_usage_discrepancies(
        records, *read_tables(spark, data_dir, "subscribers", "offers")
    )
