"""Cold path: build the call, SMS and data billing summary from the hourly archive."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.times import hour_holding, extract_hour_columns
from celltally.operators.decode import decode_records
from celltally.operators.layout import with_run_hour
from celltally.operators.summaries import BILLING_FIELDS, build_subscriber_summary
from celltally.schemas import BILLING_SUMMARY_SCHEMA, OFFERS_SCHEMA, SUBSCRIBERS_SCHEMA
from celltally.sinks.hourly import (
    hourly_table,
    publish_hours,
    read_hour_files,
    write_hours,
)
from celltally.sources.archive import (
    CDR_FEED,
    Archive,
    AvroArchive,
    load_stored_archive,
)
from celltally.sources.lists import read_lookup_table
from celltally.sources.tables import read_tables
from celltally.storage import create_work_folder


def bill_hours(
    archive: Archive,
    subscribers: DataFrame,
    offers: DataFrame,
    hours: Sequence[datetime] | None = None,
) -> DataFrame:
    """Build the billing summaries for `hours` (default: all) in one pass. Each matches a single-hour run."""
    records = decode_records(archive.read(hours), BILLING_FIELDS, keep=["folder_hour"])
    summary = build_subscriber_summary(
        records, subscribers, offers, periods=["folder_hour"]
    )
    return summary.select(
        *extract_hour_columns("folder_hour"), *BILLING_SUMMARY_SCHEMA.names
    )


def bill_hour(
    archive: Archive,
    subscribers: DataFrame,
    offers: DataFrame,
    run_time: datetime | str,
) -> DataFrame:
    """Build the billing summary for the UTC hour containing `run_time`.

    Raises FileNotFoundError if the hour has no files, rather than returning an empty summary.
    """
    hour = hour_holding(run_time)
    if not archive.hours(among=[hour]):
        raise FileNotFoundError(
            f"the archive has no files for the hour {hour:%Y-%m-%dT%H}Z"
        )
    records = decode_records(archive.read([hour]), BILLING_FIELDS)
    return with_run_hour(build_subscriber_summary(records, subscribers, offers), hour)


def run_cold(
    spark: SparkSession,
    archive_root: str,
    run_time: datetime | str,
    subscribers_path: str,
    offers_path: str,
    output_dir: str,
    feed: str = CDR_FEED,
) -> DataFrame:
    """Bill one hour of the Avro archive, publish the summary as a single Parquet file, and return that file's rows."""
    hour = hour_holding(run_time)
    subscribers = read_lookup_table(spark, subscribers_path, SUBSCRIBERS_SCHEMA)
    offers = read_lookup_table(spark, offers_path, OFFERS_SCHEMA)
    summary = bill_hour(
        AvroArchive(spark, archive_root, feed), subscribers, offers, hour
    )
    return read_hour_files(spark, publish_hours(summary, output_dir, [hour]))


def backfill(
    archive: Archive,
    subscribers: DataFrame,
    offers: DataFrame,
    table_path: str,
    time_range: tuple[datetime | str, datetime | str] | None = None,
) -> DataFrame:
    """Backfill the hourly table for the archived hours in `time_range` (inclusive; default: all) and return it.

    Only those hours are overwritten, and the operation is idempotent.
    """
    hours = archive.hours(among=time_range and _hours_between(*time_range))
    write_hours(bill_hours(archive, subscribers, offers, hours), table_path, hours)
    return hourly_table(subscribers.sparkSession, table_path).read()


def reprocess_hour(
    archive: Archive,
    subscribers: DataFrame,
    offers: DataFrame,
    table_path: str,
    run_time: datetime | str,
) -> DataFrame:
    """Recompute and overwrite one hour, e.g. to include late-arriving files, and return the whole table."""
    write_hours(
        bill_hour(archive, subscribers, offers, run_time),
        table_path,
        [hour_holding(run_time)],
    )
    return hourly_table(subscribers.sparkSession, table_path).read()


def _hours_between(
    start_time: datetime | str, end_time: datetime | str
) -> list[datetime]:
    start_hour = hour_holding(start_time)
    end_hour = hour_holding(end_time)
    step = timedelta(hours=1)
    if end_hour < start_hour:
        raise ValueError(
            f"the span ends at {end_time}, before it starts at {start_time}"
        )
    return [
        start_hour + offset * step
        for offset in range((end_hour - start_hour) // step + 1)
    ]


def hourly_billing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new hourly billing table from the full archive in `data_dir`."""
    lookups = read_tables(spark, data_dir, "subscribers", "offers")
    return backfill(
        load_stored_archive(spark, data_dir),
        *lookups,
        create_work_folder(spark, "hourly"),
    )


def hourly_billing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one new billing file per hour from the full archive in `data_dir`."""
    archive = load_stored_archive(spark, data_dir)
    summary = bill_hours(
        archive, *read_tables(spark, data_dir, "subscribers", "offers")
    )
    return read_hour_files(
        spark,
        publish_hours(summary, create_work_folder(spark, "published"), archive.hours()),
    )
