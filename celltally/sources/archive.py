"""Readers for the feed archive, stored at `YYYY/MM/DD/HH/<namespace>/<feed>/<partition>/*/*.avro`.

The directory determines a message's billing hour, regardless of the record's timestamp. Files from other feeds,
incomplete files and directories that don't represent a valid hour are ignored.
"""

import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    substring,
    substring_index,
    try_to_timestamp,
    url_decode,
    when,
)

from celltally.functions.times import hour_holding
from celltally.schemas import ARCHIVED_MESSAGE_SCHEMA, create_empty_df
from celltally.session import configure
from celltally.sources.tables import TABLE_SCHEMAS, read_table
from celltally.storage import Storage

# The full class name also works on distributions that don't register the short name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

CDR_FEED = "mobile/cdr"
HOUR_FOLDER_FORMAT = "%Y/%m/%d/%H"
ENQUEUE_TIME_FORMAT = "M/d/yyyy h:mm:ss a"
_HOUR_FOLDER_LENGTH = len("YYYY/MM/DD/HH")
_PATH_SEGMENTS = 9
_AVRO_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.avro"}


class Archive(Protocol):
    """Archived messages, partitioned by hour."""

    def hours(self, among: Sequence[datetime] | None = None) -> list[datetime]:
        """Return the sorted hours that have files, optionally restricted to `among`."""

    def read(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        """Read the messages for `hours` (default: all), with their `filepath`, `folder_hour` and `partitionid`."""

    def files(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        """List each file's `filepath`, `folder_hour` and `size` for `hours` (default: all) without reading bodies."""


@dataclass(frozen=True)
class AvroArchive:
    """An archive of Avro files under `root`. Reading an hour lists only that hour's directory."""

    spark: SparkSession
    root: str
    feed: str = CDR_FEED

    def hours(self, among: Sequence[datetime] | None = None) -> list[datetime]:
        storage = Storage(self.spark)
        pattern = re.compile(_build_file_pattern(self.feed) + "$")
        nonempty_dirs = (
            path
            for path in self._feed_folders(among)
            if any(map(pattern.search, storage.walk(path)))
        )
        return _parse_hour_folders(
            path.removesuffix(f"/{self.feed}")[-_HOUR_FOLDER_LENGTH:]
            for path in nonempty_dirs
        )

    def read(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        feed_dirs = self._feed_folders(hours)
        if not feed_dirs:
            return _filter_feed_messages(
                create_empty_df(self.spark, TABLE_SCHEMAS["cdr_capture"]), self.feed
            )
        return self._located(
            read_avro_messages(self.spark, feed_dirs, **_AVRO_READ_OPTIONS)
        )

    def files(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile")
            .options(**_AVRO_READ_OPTIONS)
            .load(self._feed_folders(hours))
        )
        return self._located(files_df).select(
            "filepath", "folder_hour", col("length").alias("size")
        )

    def _located(self, df: DataFrame) -> DataFrame:
        encoded_path = substring_index("_metadata.file_path", "/", -_PATH_SEGMENTS)
        decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        relative_path = when(
            col("_metadata.file_path").contains("%"), decoded_path
        ).otherwise(encoded_path)
        return _filter_feed_messages(
            df.withColumn("filepath", relative_path), self.feed
        )

    def _feed_folders(self, hours: Sequence[datetime] | None) -> list[str]:
        storage = Storage(configure(self.spark))
        if not storage.exists(self.root):
            raise FileNotFoundError(f"there is no archive at {self.root}")
        if hours is None:
            return [
                entry.path
                for entry in storage.glob(f"{self.root}/[0-9]*/*/*/*/{self.feed}")
            ]
        return list(
            filter(
                storage.exists,
                (
                    f"{self.root}/{hour}/{self.feed}"
                    for hour in _format_hour_folders(hours)
                ),
            )
        )


@dataclass(frozen=True)
class TableArchive:
    """An archive whose small files have been compacted into one table that retains each row's source `filepath`."""

    rows: DataFrame
    feed: str = CDR_FEED

    def hours(self, among: Sequence[datetime] | None = None) -> list[datetime]:
        hour_dirs_df = self.read(among).select(_extract_hour_folder()).distinct()
        return _parse_hour_folders(hour_dir for (hour_dir,) in hour_dirs_df.collect())

    def read(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        return _filter_feed_messages(self.rows.filter(is_in_hours(hours)), self.feed)

    def files(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        return (
            self.read(hours)
            .groupBy("filepath", "folder_hour")
            .agg(count("*").alias("size"))
        )


def load_stored_archive(spark: SparkSession, data_dir: str) -> TableArchive:
    """Load the archive from a data directory's `cdr_capture` table."""
    return TableArchive(read_table(spark, data_dir, "cdr_capture"))


def read_avro_messages(
    spark: SparkSession, paths: str | list[str], **options: str
) -> DataFrame:
    """Read messages from Avro files, directories or glob patterns."""
    return (
        configure(spark)
        .read.format(AVRO_FORMAT)
        .schema(ARCHIVED_MESSAGE_SCHEMA)
        .options(**options)
        .load(paths)
    )


def is_in_hours(hours: Sequence[datetime] | None) -> Column:
    """Return a predicate for whether `filepath` is in the directory of one of `hours`. None matches all rows."""
    if not hours:
        return lit(hours is None)
    hour_dirs = _format_hour_folders(hours)
    # Paths sort chronologically, so a range filter can be pushed down to the scan.
    return col("filepath").between(
        hour_dirs[0], hour_dirs[-1] + "~"
    ) & _extract_hour_folder().isin(hour_dirs)


def _build_file_pattern(feed: str) -> str:
    return rf"[0-9]{{4}}(/[0-9]{{2}}){{3}}/{re.escape(feed)}/[^/]+/[^/]+/[^/]*\.avro"


def _extract_hour_folder() -> Column:
    return substring("filepath", 1, _HOUR_FOLDER_LENGTH)


def _filter_feed_messages(df: DataFrame, feed: str) -> DataFrame:
    return (
        df.filter(col("filepath").rlike(rf"\A{_build_file_pattern(feed)}\z"))
        .withColumn(
            "folder_hour",
            try_to_timestamp(_extract_hour_folder(), lit("yyyy/MM/dd/HH")),
        )
        .withColumn(
            "partitionid", substring_index(substring_index("filepath", "/", -3), "/", 1)
        )
        .filter(col("folder_hour").isNotNull())
    )


def _format_hour_folders(hours: Iterable[datetime]) -> list[str]:
    return sorted({hour_holding(hour).strftime(HOUR_FOLDER_FORMAT) for hour in hours})


def _parse_hour_folders(hour_dirs: Iterable[str]) -> list[datetime]:
    hours = []
    for hour_dir in set(hour_dirs):
        with suppress(ValueError):
            hours.append(
                datetime.strptime(hour_dir, HOUR_FOLDER_FORMAT).replace(tzinfo=UTC)
            )
    return sorted(hours)
