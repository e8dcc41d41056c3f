"""Run a streaming transformation over a stored feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import replay


def replay_in_append_mode(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stream the feed in `data_dir` through `transform` into a new table, and return the emitted rows."""
    consumer, output = replay(spark, data_dir, "replay")
    store = DocumentStore(output, "parquet")
    consumer.run(store.append(transform(consumer.messages(spark)))).awaitTermination()
    return store.read(spark)
