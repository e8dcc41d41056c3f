"""Track which archive files a table has ingested. Files can arrive late, so tracking hours alone is not enough."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from celltally.functions.times import hour_holding
from celltally.operators.skew import join_lookup, filter_by_keys
from celltally.sources.archive import Archive, is_in_hours
from celltally.storage import Storage

# Maps each ledger entry to the first and last hour of its files, in epoch seconds.
Manifest = Mapping[str, Sequence[int]]


class IncrementalLoad(NamedTuple):
    """The messages from new files, and the updated `ledger` to save once they are written to the table."""

    messages: DataFrame
    ledger: Manifest


def read_new_files(
    archive: Archive,
    hours: Sequence[datetime] | None,
    table_path: str,
    manifest: Manifest,
    join_keys: Sequence[str] = ("filepath",),
) -> IncrementalLoad | None:
    """Read the files for `hours` (all if None) that have not been ingested yet. Return None if there are none.

    The manifest has one entry per load: a small Parquet table listing its files, stored alongside the table's data.
    A load that is interrupted before its manifest is saved leaves an orphaned entry.
    """
    new_files_df = archive.files(hours)
    spark = new_files_df.sparkSession
    ledger_dir = f"{table_path}/_ledger"
    reader = spark.read.schema(new_files_df.schema)
    requested_hours = [hour_holding(hour).timestamp() for hour in hours or ()]
    overlapping_paths = [
        f"{ledger_dir}/{entry}"
        for entry, (first_hour, last_hour) in manifest.items()
        if hours is None
        or any(first_hour <= hour <= last_hour for hour in requested_hours)
    ]
    if overlapping_paths:
        new_files_df = new_files_df.join(
            reader.parquet(*overlapping_paths).filter(is_in_hours(hours)),
            list(join_keys),
            "left_anti",
        )
    storage = Storage(spark)
    entry = storage.new_folder(ledger_dir, "load")
    new_files_df.write.parquet(entry)
    new_files_df = reader.parquet(entry)
    hour_starts = [
        start
        for (start,) in new_files_df.select(unix_seconds("folder_hour"))
        .distinct()
        .collect()
    ]
    if not hour_starts:
        storage.release(entry)
        return None
    archive_df = archive.read(
        [datetime.fromtimestamp(start, UTC) for start in hour_starts]
    )
    paths_df = new_files_df.select("filepath")
    messages_df = join_lookup(
        filter_by_keys(archive_df, paths_df), paths_df, "filepath", "left_semi"
    )
    return IncrementalLoad(
        messages_df,
        {**manifest, entry.rpartition("/")[2]: [min(hour_starts), max(hour_starts)]},
    )
