"""Decode the archive into a typed table partitioned by event day, so downstream jobs don't need to parse JSON."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, try_to_timestamp

from celltally.operators.decode import decode_records
from celltally.schemas import DATE, LONG, STORED_RECORD_SCHEMA, TEXT, TIME, build_schema
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.archive import ENQUEUE_TIME_FORMAT, Archive, load_stored_archive
from celltally.sources.ledger import read_new_files
from celltally.storage import cached, create_work_folder

RECORD_TABLE_SCHEMA = build_schema(
    build_schema(filepath=TEXT, sequencenumber=LONG, enqueuedtime=TIME, event_day=DATE),
    STORED_RECORD_SCHEMA,
)
_MESSAGE_KEY_COLUMNS = ["filepath", "sequencenumber"]


def load_records(
    spark: SparkSession,
    archive: Archive,
    table_path: str,
    hours: Sequence[datetime] | None = None,
) -> DataFrame:
    """Append new messages from the given archive hours (all by default) and return the table.

    Previously loaded files are skipped unless they have grown. Messages from the remaining files are deduplicated
    against their event day partitions, so the next run completes an interrupted load.
    """
    table = PartitionedTable(spark, table_path, RECORD_TABLE_SCHEMA, ["event_day"])
    if batch := read_new_files(
        archive, hours, table_path, table.recover() or {}, ["filepath", "size"]
    ):
        enqueued_time = try_to_timestamp("enqueuedtimeutc", lit(ENQUEUE_TIME_FORMAT))
        decoded = decode_records(
            batch.messages, keep=[*_MESSAGE_KEY_COLUMNS, "enqueuedtimeutc"]
        )
        records = decoded.withColumns(
            {"enqueuedtime": enqueued_time, "event_day": to_date("eventdate")}
        )
        with cached(records.select(*RECORD_TABLE_SCHEMA.names).distinct()) as incoming:
            daily_path_ranges = (
                incoming.groupBy(col("event_day").cast("string"))
                .agg(F.min("filepath"), F.max("filepath"))
                .collect()
            )
            in_path_range = col("filepath").between(
                *_get_path_range(
                    [path for _, *paths in daily_path_ranges for path in paths]
                )
            )
            existing_keys = (
                table.read([[day] for day, *_ in daily_path_ranges])
                .filter(in_path_range)
                .select(*_MESSAGE_KEY_COLUMNS)
            )
            table.append(
                incoming
                if existing_keys.isEmpty()
                else incoming.join(existing_keys, _MESSAGE_KEY_COLUMNS, "left_anti")
            )
        table.save_progress(batch.ledger)
    return table.read()


def _get_path_range(paths: Sequence[str]) -> tuple[str, str]:
    return min(paths, default=""), max(paths, default="")


def archived_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full archive in `data_dir` into a new table."""
    return load_records(
        spark,
        load_stored_archive(spark, data_dir),
        create_work_folder(spark, "records"),
    )
