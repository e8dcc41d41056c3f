"""Side output for late messages that arrive behind a windowed job's watermark, e.g. from a lagging partition."""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.times import LATENESS_SECONDS, is_on_time
from celltally.operators.decode import decode_records
from celltally.schemas import MESSAGE_SCHEMA, TIME, build_schema
from celltally.sinks.documents import DocumentStore
from celltally.sources.feed import Consumer
from celltally.storage import Storage, cached

LATE_MESSAGE = build_schema(MESSAGE_SCHEMA, eventdate=TIME, watermark=TIME)


def append_results(
    consumer: Consumer,
    results: DataFrame,
    store: DocumentStore,
    stragglers: DocumentStore | None = None,
) -> StreamingQuery:
    """Start a query that appends results computed from on-time records to `store`. See `write_results`."""
    if stragglers is None:
        return consumer.run(store.append(results))
    store.declare(results.sparkSession, results.schema)
    return write_results(consumer, results, store.append_delivery, stragglers)


def write_results(
    consumer: Consumer,
    results: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    stragglers: DocumentStore | None,
    time_scale: int = 1,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of results to `write_batch`.

    `stragglers` receives every message that was enqueued on time but has an event time at or before its micro-batch's
    watermark, along with that watermark. Such a message is missing only from the windows that had ended by then.
    Detecting these messages reads the feed a second time, but parses only those enqueued early enough to qualify.
    `time_scale` is the factor by which the job has multiplied its watermarked timestamps.
    """
    if stragglers is None:
        return consumer.run(results.writeStream.foreachBatch(write_batch))
    spark = results.sparkSession
    stragglers.declare(spark, LATE_MESSAGE)
    messages = consumer.messages(spark).select(struct("*").alias("message"))
    combined_df = results.select(struct("*").alias("result")).unionByName(
        messages, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = timestamp_micros(
            lit(
                1000
                * _read_late_event_watermark_ms(Storage(spark), consumer, batch_id)
                // time_scale
            )
        )
        is_late_candidate = col("message.enqueuedtime") < watermark + lit(
            timedelta(seconds=LATENESS_SECONDS)
        )
        with cached(
            batch_df.filter(col("result").isNotNull() | is_late_candidate)
        ) as filtered_df:
            write_batch(
                filtered_df.filter("result IS NOT NULL").select("result.*"), batch_id
            )
            decoded_df = decode_records(
                filtered_df.filter(is_late_candidate).select("message", "message.body"),
                ["eventdate"],
                ["message"],
            )
            candidates = decoded_df.select(
                "message.*", "eventdate", watermark.alias("watermark")
            )
            stragglers.append_delivery(
                candidates.filter(is_on_time()).filter("eventdate <= watermark"),
                batch_id,
            )

    return consumer.run(combined_df.writeStream.foreachBatch(process_batch))


def _read_late_event_watermark_ms(
    storage: Storage, consumer: Consumer, batch_id: int
) -> int:
    """Read the watermark that Spark uses to filter late events in a micro-batch.

    Spark uses the previous batch's watermark, stored on the second line of that batch's offset log file.
    """
    if batch_id == 0:
        return 0
    offset_log = storage.read_bytes(
        f"{consumer.checkpoint}/main/offsets/{batch_id - 1}"
    )
    return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
