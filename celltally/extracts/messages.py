"""Extracts of the stored feed at each processing step, from raw message body to dashboard payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from celltally.functions.records import CALL
from celltally.functions.times import format_iso_millis
from celltally.operators.dashboard import build_dashboard_rows, serialize_payloads
from celltally.operators.decode import (
    body_to_text,
    decode_records_of_type,
    decode_records,
    parse_records,
    repartition_for_decoding,
)
from celltally.operators.layout import with_hour_keys
from celltally.schemas import RECORD_SCHEMA
from celltally.sources.tables import read_table

_MESSAGE_ID_COLUMNS = ("partitionid", "sequencenumber")


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message body as a string, for inspecting the raw payload a tower sent."""
    return body_to_text(read_table(spark, data_dir, "cdr_feed")).select(
        *_MESSAGE_ID_COLUMNS, "json"
    )


def null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each message that are null after parsing."""
    parsed = parse_records(
        body_to_text(repartition_for_decoding(read_table(spark, data_dir, "cdr_feed")))
    )
    null_field_names = (
        when(col("record")[name].isNull(), name) for name in RECORD_SCHEMA.names
    )
    return parsed.select(
        *_MESSAGE_ID_COLUMNS, concat_ws(",", *null_field_names).alias("null_fields")
    )


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed into one record per message."""
    return decode_records(read_table(spark, data_dir, "cdr_feed"))


def records_of_one_type(
    spark: SparkSession, data_dir: str, billing_type: str = CALL
) -> DataFrame:
    """Return the feed records whose billing type exactly matches `billing_type`."""
    return decode_records_of_type(read_table(spark, data_dir, "cdr_feed"), billing_type)


def event_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message's event time to the ISO 8601 format sent to external receivers."""
    records = decode_records(
        read_table(spark, data_dir, "cdr_feed"), ["eventdate"], keep=_MESSAGE_ID_COLUMNS
    )
    return records.select(
        *_MESSAGE_ID_COLUMNS, format_iso_millis("eventdate").alias("event_time")
    )


def message_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each message to its archive directory and hourly file, based on enqueue time."""
    feed = read_table(spark, data_dir, "cdr_feed")
    return with_hour_keys(
        feed.select(*_MESSAGE_ID_COLUMNS, "enqueuedtime"), "enqueuedtime"
    )


def dashboard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be sent to the dashboard."""
    return build_dashboard_rows(
        decoded_feed(spark, data_dir), read_table(spark, data_dir, "towers")
    )


def dashboard_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payloads that would be sent to the dashboard."""
    return serialize_payloads(dashboard_fields(spark, data_dir))
