"""Plain partitioned Parquet tables that support safe job reruns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from celltally.schemas import create_empty_df
from celltally.session import configure
from celltally.storage import Storage

# One value per partition column.
Partition = Sequence[int | date | str | None]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table that any engine can read. Writes touch only the affected partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or only `partitions` without listing the others. Empty before the first write."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{self._folder(p)}" for p in partitions]
        )
        if not (paths := list(filter(Storage(configure(self.spark)).exists, paths))):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in `rows`. Any listed `partitions` with no new rows are truncated."""
        self._replace(rows, [self._folder(partition) for partition in partitions])

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        progress: Any = None,
    ) -> None:
        """Like `replace`, but safe for rows derived from the table itself, which an interrupted write could lose.

        The rows are first staged in a hidden directory and recorded in the table's journal with the new `progress`.
        At that point the rewrite is committed: if this run is interrupted, `recover` completes it.
        """
        storage = Storage(self.spark)
        staging_dir = storage.new_folder(f"{self.path}/_rewrites", "rows")
        rows.write.parquet(staging_dir)
        pending = {
            "rows": staging_dir,
            "folders": [self._folder(partition) for partition in partitions],
        }
        storage.write_json(self._journal, {"progress": progress, "pending": pending})
        self.recover()
        storage.release(staging_dir)

    def recover(self) -> Any:
        """Complete any pending rewrite and return the job's last saved progress."""
        journal = Storage(self.spark).read_json(self._journal, {"progress": None})
        if pending := journal.get("pending"):
            self._replace(
                self.spark.read.schema(self.schema).parquet(pending["rows"]),
                pending["folders"],
            )
            self.save_progress(journal["progress"])
        return journal["progress"]

    def save_progress(self, progress: Any) -> None:
        """Save the job's load progress to the journal as a JSON value."""
        Storage(self.spark).write_json(self._journal, {"progress": progress})

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal.json"

    def _folder(self, partition: Partition) -> str:
        values = (
            _NULL_PARTITION_VALUE if value is None else value for value in partition
        )
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = rows.select(*self.schema.names).hint(
            "rebalance", *self.partition_by
        )
        return rebalanced_df.write.partitionBy(*self.partition_by)

    def _replace(self, rows: DataFrame, subdirs: Sequence[str]) -> None:
        storage = Storage(self.spark)
        existing_files = {
            subdir: storage.glob(f"{self.path}/{subdir}/*.parquet")
            for subdir in subdirs
        }
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        for subdir, files in existing_files.items():
            # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
            if files and storage.exists(files[0].path):
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{subdir}")
