"""Expose the result of a streaming query as a SQL view.

Rows are written to shared storage rather than Spark's memory sink, so results can be of any size, survive a restart
and be read by other applications.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from celltally.sinks.keyed import KeyedTable

# A final transformation of each micro-batch. It must preserve the columns and may cache the rows during the write.
Finalizer = Callable[[DataFrame], AbstractContextManager[DataFrame]]


def build_append_view_writer(
    stream_df: DataFrame, view_name: str, path: str
) -> DataStreamWriter:
    """Build a writer that exposes all rows emitted so far as a view. Small micro-batches are periodically compacted."""
    table = KeyedTable(stream_df.sparkSession, path)
    return _build_view_writer(stream_df, view_name, table, table.append).outputMode(
        "append"
    )


def build_aggregate_view_writer(
    stream_df: DataFrame,
    view_name: str,
    path: str,
    keys: Sequence[str] = (),
    finalizer: Finalizer = nullcontext,
) -> DataStreamWriter:
    """Build a writer that exposes the current rows of a streaming aggregate as a view.

    With `keys`, each micro-batch upserts the changed rows. Otherwise it writes the complete result, which is suitable
    for small aggregates.
    """
    table = KeyedTable(stream_df.sparkSession, path, keys)
    write_fn, output_mode = (
        (table.upsert, "update") if keys else (table.replace, "complete")
    )
    return _build_view_writer(
        stream_df, view_name, table, write_fn, finalizer
    ).outputMode(output_mode)


def _build_view_writer(
    stream_df: DataFrame,
    view_name: str,
    table: KeyedTable,
    write_fn: Callable,
    finalizer: Finalizer = nullcontext,
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with finalizer(batch_df) as finalized_df:
            write_fn(finalized_df, batch_id)
        table.read().createOrReplaceTempView(view_name)

    table.read(stream_df.schema).createOrReplaceTempView(view_name)
    return stream_df.writeStream.foreachBatch(write_batch)
