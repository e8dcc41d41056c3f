"""Predicates and measures over call detail records, which may contain missing or invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, substring, when

# Billing types exactly as the network sends them. Any other spelling is not billed.
CALL, SMS, DATA = "call", "sms", "data"
BILLABLE_TYPES = (CALL, SMS, DATA)

USAGE_MEASURES = ("calls", "texts", "data_records", "call_seconds", "data_bytes")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_billing_type(*billing_types: str) -> Column:
    """Check whether the billing type exactly matches one of `billing_types`."""
    return col("billingtype").isin(*billing_types)


def is_non_empty(column: Column | str) -> Column:
    """Check whether a string is neither null nor empty."""
    return as_column(column) != ""


def is_finite(column: Column | str) -> Column:
    """Check whether a double is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(column) < float("inf")


def has_time() -> Column:
    """Check whether the record has an event time."""
    return col("eventdate").isNotNull()


def has_tower() -> Column:
    """Check whether the record has a tower ID. The ID need not exist in the lookup table."""
    return col("towerid").isNotNull()


def has_device() -> Column:
    """Check whether the record identifies a device. Handsets without an IMEI report all zeros."""
    return col("imei").rlike("[^0]")


def has_two_parties() -> Column:
    """Check whether the calling and called numbers are non-empty and distinct."""
    return (
        is_non_empty("fromnumber")
        & is_non_empty("tonumber")
        & (col("fromnumber") != col("tonumber"))
    )


def extract_network_prefix(phone_number: Column | str) -> Column:
    """Return the network prefix (first six characters) of a number in international format, otherwise null."""
    return when(as_column(phone_number).startswith("+"), substring(phone_number, 1, 6))


def caller_or_null() -> Column:
    """Return the calling number, or null if it is empty."""
    return when(is_non_empty("fromnumber"), col("fromnumber"))


def positive(column: Column | str) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return when(as_column(column) > 0, as_column(column))


def call_seconds() -> Column:
    """Return the duration of an answered call, or null for any other record."""
    return when(is_billing_type(CALL), positive("duration"))


def data_bytes() -> Column:
    """Return the byte count of a data record with positive volume, or null for any other record."""
    return when(is_billing_type(DATA), positive("bytes"))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(column))


def build_usage_aggregates() -> list[Column]:
    """Build the subscriber usage aggregates named in `USAGE_MEASURES`."""
    return [
        count_if(is_billing_type(CALL)).alias("calls"),
        count_if(is_billing_type(SMS)).alias("texts"),
        count_if(is_billing_type(DATA)).alias("data_records"),
        sum_or_zero(call_seconds()).alias("call_seconds"),
        sum_or_zero(data_bytes()).alias("data_bytes"),
    ]
