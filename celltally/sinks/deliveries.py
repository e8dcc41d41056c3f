"""An append-only table for jobs that write from `foreachBatch`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltally.storage import Storage


def discard_batch(rows: DataFrame) -> None:
    """Send an already written micro-batch to the noop sink. A stream commits state only if its output is consumed."""
    rows.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class MicroBatchLog:
    """A table with one partition per micro-batch. Partitions are published atomically and are immutable."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def append(self, rows: DataFrame, delivery: int, **options: str) -> None:
        """Write the micro-batch with batch ID `delivery`, unless an earlier attempt already committed it."""
        storage = Storage(self.spark)
        partition_path = f"{self.path}/delivery={delivery}"
        if storage.exists(f"{self.path}/delivery={delivery + 1}"):
            raise ValueError(
                f"{self.path} is past delivery {delivery}: it belongs to another checkpoint"
            )
        if storage.exists(partition_path):
            discard_batch(rows)
            return
        with storage.staging(self.path) as staging_dir:
            rows.write.save(staging_dir, self.format, **options)
            storage.publish(staging_dir, partition_path)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.spark.read.load(self.path, self.format).drop("delivery")
