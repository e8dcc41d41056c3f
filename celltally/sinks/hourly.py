"""Sinks for hourly billing summaries: a partitioned table, or one export file per hour."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, format_string, lit

from celltally.schemas import (
    HOUR_PARTITION_SCHEMA,
    HOURLY_SUMMARY_SCHEMA,
    create_empty_df,
)
from celltally.sinks.partitioned import Partition, PartitionedTable
from celltally.storage import FileInfo, Storage

# The hourly file name format that the warehouse expects.
HOUR_FILE_FORMAT = "%Y%m%d%H_consolidated.parquet"


def hourly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the hourly summary table at `path`, partitioned by Year, Month, Day and Hour."""
    return PartitionedTable(
        spark, path, HOURLY_SUMMARY_SCHEMA, HOUR_PARTITION_SCHEMA.names
    )


def hour_partition(hour: datetime) -> Partition:
    """Return the partition values for `hour` in an hourly table."""
    return hour.year, hour.month, hour.day, hour.hour


def get_hour_versions(spark: SparkSession, path: str) -> dict[datetime, str]:
    """Map each hour in an hourly table to its version: the name of its first file, which changes on every write."""
    storage, versions = Storage(spark), {}
    if not storage.exists(path):
        raise FileNotFoundError(f"there is no hourly table at {path}")
    for file in storage.glob(f"{path}/Year=*/Month=*/Day=*/Hour=*/*.parquet"):
        *partition_dirs, file_name = file.path.split("/")[-5:]
        versions.setdefault(
            datetime(
                *(int(folder.partition("=")[2]) for folder in partition_dirs),
                tzinfo=UTC,
            ),
            file_name,
        )
    return versions


def write_hours(summary: DataFrame, path: str, hours: Sequence[datetime]) -> None:
    """Overwrite the partitions for `hours` in parallel, including those with no rows in `summary`."""
    hourly_table(summary.sparkSession, path).replace(
        summary, map(hour_partition, hours)
    )


def publish_hours(
    summary: DataFrame, folder: str, hours: Sequence[datetime]
) -> list[str]:
    """Publish each hour's summary as a single file with all columns, and return the file paths.

    The summary is computed in parallel, but each file is written by one task, so `write_hours` is faster if the
    consumer can read a directory. Each file becomes visible only when complete and replaces any previous version.
    """
    spark = summary.sparkSession
    storage = Storage(spark)
    file_hour = format_string("%04d%02d%02d%02d", *HOUR_PARTITION_SCHEMA.names)
    # Partition by position in `hours`: hash partitioning would give some tasks several hours and others none.
    partition_id = array_position(
        lit(["", *(f"{hour:%Y%m%d%H}" for hour in hours)]), col("file_hour")
    ).cast("int")
    by_hour = summary.withColumn("file_hour", file_hour).repartitionById(
        max(len(hours), 1), partition_id
    )
    paths = [f"{folder}/{hour.strftime(HOUR_FILE_FORMAT)}" for hour in hours]
    with storage.staging(folder) as staging_dir:
        by_hour.write.option("maxRecordsPerFile", 0).partitionBy("file_hour").parquet(
            staging_dir
        )
        for hour, path in zip(hours, paths):
            partition_dir = f"{staging_dir}/file_hour={hour:%Y%m%d%H}"
            if not storage.exists(partition_dir):
                create_empty_df(spark, HOURLY_SUMMARY_SCHEMA).write.parquet(
                    partition_dir
                )
            (staged_file,) = storage.glob(f"{partition_dir}/part-*.parquet")
            storage.publish(staged_file.path, path)
    return paths


def list_published_hours(spark: SparkSession, folder: str) -> dict[datetime, FileInfo]:
    """Return the published hourly files in `folder`, keyed by hour."""
    storage = Storage(spark)
    if not storage.exists(folder):
        raise FileNotFoundError(f"there is no folder of published hours at {folder}")
    files = storage.glob(f"{folder}/{'[0-9]' * 10}_consolidated.parquet")
    return {
        datetime.strptime(file.path.rpartition("/")[2], HOUR_FILE_FORMAT).replace(
            tzinfo=UTC
        ): file
        for file in files
    }


def read_hour_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read published hourly files, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(HOURLY_SUMMARY_SCHEMA).parquet(*paths)
        if paths
        else create_empty_df(spark, HOURLY_SUMMARY_SCHEMA)
    )
