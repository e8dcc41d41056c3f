"""Batch versions of the job summaries, computed without publishing any output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from celltally.functions.rating import uri_cost, volume
from celltally.functions.records import DATA
from celltally.functions.times import event_window
from celltally.operators.decode import filter_by_billing_type
from celltally.operators.enrich import repeated_subscribers, with_offers
from celltally.operators.summaries import (
    build_call_documents,
    build_call_summary,
    build_data_summary,
    build_sms_summary,
    build_subscriber_summary,
    tower_traffic,
    aggregate_call_windows,
)
from celltally.plans.cold import bill_hours
from celltally.sources.archive import load_stored_archive
from celltally.sources.tables import read_table, read_tables


def billed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing summary for each archived hour, labeled with that hour."""
    return bill_hours(
        load_stored_archive(spark, data_dir),
        *read_tables(spark, data_dir, "subscribers", "offers")
    )


def billed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call, SMS and data billing rows for the full CDR history."""
    return build_subscriber_summary(
        *read_tables(spark, data_dir, "cdr_history", "subscribers", "offers")
    )


def billed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total call duration per subscriber and destination number."""
    return build_call_summary(
        *read_tables(spark, data_dir, "cdr_history", "subscribers")
    )


def billed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMS count per subscriber and destination number."""
    return build_sms_summary(
        *read_tables(spark, data_dir, "cdr_history", "subscribers")
    )


def billed_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data volume and cost per subscriber, website and offer."""
    return build_data_summary(
        *read_tables(spark, data_dir, "cdr_history", "subscribers", "offers")
    )


def volume_per_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data volume per phone number, in billing units."""
    data_records = filter_by_billing_type(
        read_table(spark, data_dir, "cdr_history"), DATA
    )
    return data_records.groupBy("fromnumber").agg(volume(F.sum("bytes")).alias("mb"))


def price_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed rates and the data cost per website and offer."""
    history, offers = read_tables(spark, data_dir, "cdr_history", "offers")
    return (
        with_offers(filter_by_billing_type(history, DATA), offers)
        .groupBy("uri", "offer")
        .agg(
            F.sum("costpermb").alias("costpermb"),
            uri_cost(F.sum("bytes"), F.min("costpermb")).alias("uricost"),
        )
    )


def history_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical calls by ten-minute window, tower, caller and callee."""
    history, subscribers = read_tables(spark, data_dir, "cdr_history", "subscribers")
    return aggregate_call_windows(history, repeated_subscribers(subscribers))


def history_call_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert historical call windows to the document schema, for backfilling a new document store."""
    return build_call_documents(history_call_windows(spark, data_dir))


def records_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical records per ten-minute window and billing type."""
    return (
        read_table(spark, data_dir, "cdr_history")
        .groupBy(event_window(), "billingtype")
        .agg(count("*").alias("records"))
        .selectExpr(
            "window.start AS window_from",
            "window.end AS window_to",
            "billingtype",
            "records",
        )
    )


def history_tower_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bytes and event count per tower name over the CDR history."""
    return tower_traffic(*read_tables(spark, data_dir, "cdr_history", "towers"))
