"""Push rows from the executors to an external receiver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from celltally.operators.dashboard import serialize_payloads
from celltally.schemas import TEXT, build_schema, create_empty_df
from celltally.session import is_local
from celltally.sinks.receivers import PayloadSender, FolderReceiver
from celltally.storage import Storage


def push_rows(stream_df: DataFrame, sender: PayloadSender) -> DataStreamWriter:
    """Build a writer that sends each row as JSON at least once. Offsets are committed after the whole batch is sent.

    Rows are serialized in the JVM and passed to Python in Arrow batches, so Python only has to send them.
    """
    receiver = sender.receiver
    if (
        isinstance(receiver, FolderReceiver)
        and receiver.folder.startswith("/")
        and not is_local(stream_df.sparkSession)
    ):
        raise ValueError(
            f"{receiver.folder} is each executor's own disk; give a URI, with file: for a shared mount"
        )
    return (
        serialize_payloads(stream_df)
        .mapInArrow(sender.deliver, "delivered long")
        .writeStream.format("noop")
    )


def read_received_payloads(spark: SparkSession, receiver: FolderReceiver) -> DataFrame:
    """Read everything written to a `FolderReceiver` into a `payload` column."""
    if not Storage(spark).exists(receiver.folder):
        return create_empty_df(spark, build_schema(payload=TEXT))
    return spark.read.text(receiver.folder).toDF("payload")
