"""Load published hourly files into the warehouse table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from celltally.functions.times import parse_instant
from celltally.schemas import HOUR_PARTITION_SCHEMA
from celltally.sinks.hourly import (
    hour_partition,
    hourly_table,
    list_published_hours,
    read_hour_files,
)


def load_warehouse(
    spark: SparkSession,
    published_folder: str,
    table_path: str,
    before: datetime | str | None = None,
) -> list[datetime]:
    """Load new or republished hourly files, optionally only for hours earlier than `before`.

    Each file overwrites its hour partition and progress is saved afterwards, so an interrupted load is safe to rerun.
    Returns the loaded hours.
    """
    table = hourly_table(spark, table_path)
    progress = table.recover() or {}
    pending_files = {
        hour: file
        for hour, file in list_published_hours(spark, published_folder).items()
        if (before is None or hour < parse_instant(before))
        and progress.get(hour.isoformat()) != [file.size, file.modified_ms]
    }
    if pending_files:
        table.replace(
            read_hour_files(spark, [file.path for file in pending_files.values()]),
            map(hour_partition, pending_files),
        )
        table.save_progress(
            progress
            | {
                hour.isoformat(): [file.size, file.modified_ms]
                for hour, file in pending_files.items()
            }
        )
    return sorted(pending_files)


def compute_control_totals(summaries: DataFrame) -> DataFrame:
    """Total the rows, call seconds, SMS, data volume and data charges by hour and billing type to validate a load."""
    return summaries.groupBy(*HOUR_PARTITION_SCHEMA.names, "BillingType").agg(
        count("*").alias("summary_rows"),
        F.sum("CallDuration").alias("call_duration"),
        F.sum("SMSCount").alias("sms_count"),
        F.sum("MB").alias("mb"),
        F.sum("URICost").alias("uri_cost"),
    )
