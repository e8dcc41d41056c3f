"""Aggregate usage for billing, per ten-minute window and per tower.

A record counts once per matching subscriber row, and a data record also counts once per matching offer row. Joining
first would fan out the records before the shuffle, so they are aggregated first and the totals are multiplied by
the number of matching rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from celltally.functions.rating import BYTES_PER_MB, uri_cost, volume
from celltally.functions.records import BILLABLE_TYPES, CALL, DATA, SMS, is_billing_type
from celltally.functions.times import WINDOW_SECONDS, event_window, format_iso_millis
from celltally.operators.decode import filter_by_billing_type
from celltally.operators.enrich import (
    with_listing_count,
    repeated_subscribers,
    with_towers,
)
from celltally.operators.layout import conform_to_schema
from celltally.operators.skew import join_lookup
from celltally.schemas import CALL_DOCUMENT_SCHEMA, OFFERS_SCHEMA, create_empty_df

BILLING_FIELDS = (
    "eventdate",
    "billingtype",
    "fromnumber",
    "tonumber",
    "duration",
    "bytes",
    "uri",
)
CALL_FIELDS = (
    "eventdate",
    "billingtype",
    "towerid",
    "fromnumber",
    "tonumber",
    "duration",
)
CALL_WINDOW_KEYS = ("window_from", "towerid", "subscriberid", "callednumber")


def aggregate_usage(records: DataFrame, *periods: Column | str) -> DataFrame:
    """Aggregate calls and SMS by caller and callee, and data by caller and URI, in one scan and one shuffle."""
    return (
        filter_by_billing_type(records, *BILLABLE_TYPES)
        .groupBy(
            *periods,
            "billingtype",
            "fromnumber",
            when(~is_billing_type(DATA), col("tonumber")).alias("tonumber"),
            when(is_billing_type(DATA), col("uri")).alias("uri"),
        )
        .agg(
            F.min("eventdate").alias("first_event"),
            count("*").alias("records"),
            count("eventdate").alias("timed_records"),
            F.sum("duration").alias("seconds"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def price_usage(
    totals: DataFrame,
    offers: DataFrame,
    keep: Sequence[str] = (),
    bytes_per_unit: int = BYTES_PER_MB,
) -> DataFrame:
    """Convert usage totals with a `listings` column into billing rows, one per offer matching the URI.

    CostPerMB sums the rate once per counted record; the price, URICost, uses the offer's lowest rate.
    """
    rates = offers.groupBy("uri", "offer").agg(
        count("*").alias("offer_rows"),
        F.sum("costpermb").alias("rate_sum"),
        F.min("costpermb").alias("rate"),
    )
    listing_count = col("listings")
    billed_bytes = when(
        is_billing_type(DATA),
        col("total_bytes") * listing_count * coalesce("offer_rows", lit(1)),
    )
    return join_lookup(totals, rates, "uri").select(
        *keep,
        col("first_event").alias("EventDate"),
        col("billingtype").alias("BillingType"),
        col("fromnumber").alias("SubscriberNumber"),
        col("tonumber").alias("CalledNumber"),
        when(is_billing_type(CALL), col("seconds") * listing_count).alias(
            "CallDuration"
        ),
        when(is_billing_type(SMS), col("timed_records") * listing_count).alias(
            "SMSCount"
        ),
        col("uri").alias("URI"),
        volume(billed_bytes, bytes_per_unit).alias("MB"),
        (col("records") * listing_count * col("rate_sum")).alias("CostPerMB"),
        uri_cost(billed_bytes, "rate", bytes_per_unit).alias("URICost"),
        when(is_billing_type(DATA), "").alias("Dataplan"),
        col("offer").alias("DataOffer"),
    )


def build_subscriber_summary(
    records: DataFrame,
    subscribers: DataFrame,
    offers: DataFrame,
    periods: Sequence[str] = (),
    bytes_per_unit: int = BYTES_PER_MB,
) -> DataFrame:
    """Build the call, SMS and data billing rows for a batch of records, grouped by the `periods` columns."""
    totals = with_listing_count(
        aggregate_usage(records, *periods), repeated_subscribers(subscribers)
    )
    return price_usage(totals, offers, periods, bytes_per_unit)


def build_call_summary(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Build the call rows of the billing summary: first call time and total duration per caller and callee."""
    return build_subscriber_summary(
        filter_by_billing_type(records, CALL),
        subscribers,
        create_empty_df(records.sparkSession, OFFERS_SCHEMA),
    )


def build_sms_summary(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Build the SMS rows of the billing summary. Records with no timestamp aren't counted, so a count can be 0."""
    return build_subscriber_summary(
        filter_by_billing_type(records, SMS),
        subscribers,
        create_empty_df(records.sparkSession, OFFERS_SCHEMA),
    )


def build_data_summary(
    records: DataFrame, subscribers: DataFrame, offers: DataFrame
) -> DataFrame:
    """Build the data rows of the billing summary: volume and price per subscriber, URI and offer."""
    return build_subscriber_summary(
        filter_by_billing_type(records, DATA), subscribers, offers
    )


def aggregate_call_windows(
    records: DataFrame, repeated: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the first and last call times and total duration per window, tower, caller and callee.

    `repeated` is the output of `repeated_subscribers`. Calls with no timestamp are excluded.
    """
    return scale_duration_by_listings(call_windows(records, window_seconds), repeated)


def call_windows(records: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregate like `aggregate_call_windows`, but count each call once regardless of duplicate subscriber rows."""
    totals = (
        filter_by_billing_type(records, CALL)
        .groupBy(event_window(window_seconds), "towerid", "fromnumber", "tonumber")
        .agg(
            F.min("eventdate").alias("first_call"),
            F.max("eventdate").alias("last_call"),
            F.sum("duration").alias("callduration"),
        )
    )
    return totals.select(
        col("window.start").alias("window_from"),
        "towerid",
        col("fromnumber").alias("subscriberid"),
        col("tonumber").alias("callednumber"),
        "first_call",
        "last_call",
        "callduration",
    )


def scale_duration_by_listings(
    window_totals: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Multiply `callduration` by the number of subscriber rows for its `subscriberid`, defaulting to 1."""
    with_counts = with_listing_count(
        window_totals.withColumn("fromnumber", col("subscriberid")), repeated
    )
    return with_counts.withColumn(
        "callduration", col("callduration") * col("listings")
    ).select(window_totals.columns)


def build_call_documents(window_totals: DataFrame) -> DataFrame:
    """Convert windowed call totals to the document store schema.

    `windowstart` and `windowend` are the first and last call times, not the window bounds. The tower and window are
    omitted, so two documents can be identical.
    """
    overrides = {
        "windowstart": format_iso_millis("first_call"),
        "windowend": format_iso_millis("last_call"),
        "billingtype": lit(CALL),
    }
    return conform_to_schema(window_totals, CALL_DOCUMENT_SCHEMA, overrides)


def tower_traffic(records: DataFrame, towers: DataFrame) -> DataFrame:
    """Sum bytes and count events of all types per tower name. Unknown and unnamed towers are grouped under null."""
    return (
        with_towers(records, towers.select("towerId", "Name"))
        .groupBy("Name")
        .agg(F.sum("bytes").alias("total_bytes"), count("*").alias("event_count"))
        .select("total_bytes", "event_count", "Name")
    )
