"""Usage by event hour, restated as late records arrive in subsequent archive hours."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from celltally.functions.records import (
    BILLABLE_TYPES,
    has_time,
    is_billing_type,
    sum_or_zero,
)
from celltally.functions.times import hour_start
from celltally.operators.decode import decode_records
from celltally.schemas import DATE, LONG, TEXT, TIME, build_schema
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.archive import Archive
from celltally.sources.ledger import read_new_files
from celltally.storage import truncate_lineage

_KEY_SCHEMA = build_schema(
    event_day=DATE, event_hour=TIME, fromnumber=TEXT, billingtype=TEXT
)
_MEASURE_SCHEMA = build_schema(
    records=LONG, late_records=LONG, total_duration=LONG, total_bytes=LONG
)


def aggregate_usage_by_event_hour(messages: DataFrame) -> DataFrame:
    """Aggregate usage by event hour, number and billing type. Records archived after their event hour count as late."""
    fields = ["eventdate", "fromnumber", "billingtype", "duration", "bytes"]
    return (
        decode_records(messages, fields, keep=["folder_hour"])
        .filter(has_time() & is_billing_type(*BILLABLE_TYPES))
        .withColumns(
            {"event_day": to_date("eventdate"), "event_hour": hour_start("eventdate")}
        )
        .groupBy(*_KEY_SCHEMA.names)
        .agg(
            count("*").alias("records"),
            count_if(col("folder_hour") > col("event_hour")).alias("late_records"),
            sum_or_zero("duration").alias("total_duration"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
    )


def restate_usage(
    spark: SparkSession,
    archive: Archive,
    table_path: str,
    hours: Sequence[datetime] | None = None,
) -> DataFrame:
    """Merge new files from the given archive hours (all by default) into the usage totals and return the totals.

    Each file is merged only once, so an hour can be processed while it is still being archived and again later.
    Only the event day partitions affected by the new records are read and rewritten.
    """
    table = PartitionedTable(
        spark, table_path, build_schema(_KEY_SCHEMA, _MEASURE_SCHEMA), ["event_day"]
    )
    if batch := read_new_files(archive, hours, table_path, table.recover() or {}):
        new_usage = truncate_lineage(aggregate_usage_by_event_hour(batch.messages))
        affected_days = (
            new_usage.select(col("event_day").cast("string")).distinct().collect()
        )
        totals = (
            new_usage.unionByName(table.read(affected_days))
            .groupBy(*_KEY_SCHEMA.names)
            .agg(*(F.sum(name).alias(name) for name in _MEASURE_SCHEMA.names))
        )
        table.rewrite(totals, progress=batch.ledger)
    return table.read().drop("event_day")
