"""Deduplicate records that towers resend or the broker redelivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.times import is_on_time
from celltally.operators.decode import decode_records
from celltally.schemas import MESSAGE_SCHEMA, STORED_RECORD_SCHEMA
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import Consumer, replay
from celltally.storage import cached
from celltally.streaming.lateness import filter_on_time_records

_ENVELOPE_COLUMNS = [name for name in MESSAGE_SCHEMA.names if name != "body"]


def run_drop_resends(
    spark: SparkSession, consumer: Consumer, records_path: str, aside_path: str
) -> StreamingQuery:
    """Append each distinct on-time record to `records_path` in the micro-batch where it first appears.

    Other messages are dropped as duplicates or written to `aside_path` with their body and a `reason`: `untimely` if
    late, future-dated or undated, and `lagging` if the partition is so far behind that their state has been evicted.

    Spark's streaming deduplication shuffles every copy of a record to one task. Here the state is a count, so copies
    are partially aggregated before the shuffle. A record is new if all its copies so far are in the current batch.
    """
    messages = consumer.messages(spark)
    decoded = decode_records(
        messages.withColumn("raw", col("body")), keep=[*_ENVELOPE_COLUMNS, "raw"]
    )
    reason = when(is_on_time(), "lagging").otherwise("untimely")
    tagged_messages = decoded.withColumnRenamed("raw", "body").withColumn(
        "reason", reason
    )
    on_time_records = filter_on_time_records(
        decode_records(messages, keep=["enqueuedtime"])
    )
    counts = on_time_records.groupBy(*STORED_RECORD_SCHEMA.names).agg(
        count("*").alias("copies")
    )
    output_log = MicroBatchLog(spark, records_path)
    side_output = DocumentStore(aside_path, "parquet")
    side_output.declare(spark, tagged_messages.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_message = col("copies").isNull()
        copy_counts = (
            batch_df.filter(~is_message | is_on_time())
            .groupBy(*STORED_RECORD_SCHEMA.names)
            .agg(
                count_if(is_message).alias("delivered"), F.max("copies").alias("so_far")
            )
        )
        with cached(batch_df), cached(copy_counts):
            output_log.append(
                copy_counts.filter("delivered = so_far").select(
                    *STORED_RECORD_SCHEMA.names
                ),
                batch_id,
            )
            max_expired_time = (
                copy_counts.filter("so_far IS NULL").agg(F.max("eventdate")).scalar()
            )
            rejected = batch_df.filter(
                is_message & (~is_on_time() | (col("eventdate") <= max_expired_time))
            )
            side_output.append_delivery(rejected.drop("copies"), batch_id)

    combined = tagged_messages.unionByName(counts, allowMissingColumns=True)
    return consumer.run(
        combined.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def distinct_timely_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its deduplicated on-time records."""
    consumer, output = replay(spark, data_dir, "resends")
    run_drop_resends(
        spark, consumer, f"{output}/records", f"{output}/aside"
    ).awaitTermination()
    return MicroBatchLog(spark, f"{output}/records").read()
