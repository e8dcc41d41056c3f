"""Append-only stores for rows that are final once a stream emits them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from celltally.sinks.deliveries import MicroBatchLog
from celltally.storage import Storage

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class DocumentStore:
    """A sink backed by a JSON or Parquet directory, or by any Spark connector when `path` is None.

    For a directory, Spark logs which files belong to each micro-batch, so writes are exactly-once across restarts.
    """

    path: str | None
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each row once."""
        writer = (
            rows.writeStream.outputMode("append")
            .format(self.format)
            .options(**self._options())
        )
        self.declare(rows.sparkSession, rows.schema, by_delivery=False)
        return writer if self.path is None else writer.option("path", self.path)

    def append_delivery(self, rows: DataFrame, delivery: int) -> None:
        """Append a micro-batch from `foreachBatch` instead of using `append`. Connector writes are at-least-once."""
        if self.path is None:
            rows.write.save(format=self.format, mode="append", **self._options())
        else:
            MicroBatchLog(rows.sparkSession, self.path, self.format).append(
                rows, delivery, **self._options()
            )

    def takes_deliveries(self, spark: SparkSession, if_new: bool) -> bool:
        """Return whether to use `append_delivery` rather than `append`. An existing directory keeps its layout."""
        if self.path is None:
            return if_new
        storage = Storage(spark)
        if storage.exists(f"{self.path}/_spark_metadata"):
            return False
        return if_new or storage.exists(f"{self.path}/delivery=0")

    def declare(
        self, spark: SparkSession, schema: StructType, by_delivery: bool = True
    ) -> None:
        """Save the schema in the directory, so that reads preserve types and work before any data is written."""
        if self.path is None:
            return
        storage = Storage(spark)
        if storage.exists(
            f"{self.path}/{'_spark_metadata' if by_delivery else 'delivery=0'}"
        ):
            raise ValueError(
                f"{self.path} was filled in another layout, and readers would see only one of the two"
            )
        storage.write_json(f"{self.path}/_schema.json", schema.toDDL())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored documents, using the saved schema if there is one."""
        reader = spark.read.format(self.format).options(**self._options())
        saved_schema = self.path and Storage(spark).read_json(
            f"{self.path}/_schema.json"
        )
        return (
            (reader.schema(saved_schema) if saved_schema else reader)
            .load(self.path)
            .drop("delivery")
        )

    def _options(self) -> dict[str, str]:
        return {**(_JSON_OPTIONS if self.format == "json" else {}), **self.options}
