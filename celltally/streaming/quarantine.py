"""Split the feed into billable records and a quarantine table of invalid messages with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, json_object_keys, length, when
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import (
    BILLABLE_TYPES,
    CALL,
    DATA,
    has_time,
    is_billing_type,
    is_non_empty,
)
from celltally.operators.decode import decode_utf8, decode_records
from celltally.schemas import MESSAGE_SCHEMA, STORED_RECORD_SCHEMA
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sources.feed import Consumer, replay
from celltally.storage import cached

_ENVELOPE_COLUMNS = ["partitionid", "sequencenumber", "enqueuedtime", "partitionkey"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each message and set `reason` to the first check it fails. Only invalid messages keep their body."""
    measure = (
        when(is_billing_type(CALL), col("duration"))
        .when(is_billing_type(DATA), col("bytes"))
        .otherwise(0)
    )
    checks = {
        "empty": length("raw") > 0,
        # Only bodies without an event time need reparsing to check whether they are JSON objects.
        "unreadable": has_time() | json_object_keys(decode_utf8("raw")).isNotNull(),
        "no_event_time": has_time(),
        "no_caller": is_non_empty("fromnumber"),
        "unknown_type": is_billing_type(*BILLABLE_TYPES),
        "bad_measure": measure >= 0,
    }
    failures = (
        when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    )
    return (
        decode_records(
            messages.withColumn("raw", col("body")), keep=[*_ENVELOPE_COLUMNS, "raw"]
        )
        .withColumn("reason", coalesce(*failures))
        .withColumn("body", when(col("reason").isNotNull(), col("raw")))
        .drop("raw")
    )


def run_quarantine(
    spark: SparkSession, consumer: Consumer, accepted_path: str, quarantine_path: str
) -> StreamingQuery:
    """Route each message to either the accepted table or the quarantine table, decoding it only once."""
    accepted = MicroBatchLog(spark, accepted_path)
    quarantine = MicroBatchLog(spark, quarantine_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        with cached(batch_df):
            accepted.append(
                batch_df.filter(is_valid).select(
                    *_ENVELOPE_COLUMNS, *STORED_RECORD_SCHEMA.names
                ),
                batch_id,
            )
            quarantine.append(
                batch_df.filter(~is_valid).select(*MESSAGE_SCHEMA.names, "reason"),
                batch_id,
            )

    return consumer.run(
        validate_messages(consumer.messages(spark)).writeStream.foreachBatch(
            process_batch
        )
    )


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its unbillable messages, with the rejection reason and body size."""
    consumer, output = replay(spark, data_dir, "quarantine")
    run_quarantine(
        spark, consumer, f"{output}/accepted", f"{output}/quarantine"
    ).awaitTermination()
    quarantine = MicroBatchLog(spark, f"{output}/quarantine").read()
    return quarantine.select(
        *_ENVELOPE_COLUMNS, "reason", length("body").cast("long").alias("body_bytes")
    )
