"""Alert subscribers when their data usage reaches percentage thresholds of a daily allowance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, explode, lit, to_date, window
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.records import DATA, is_non_empty, coalesce_zero
from celltally.operators.decode import decode_records_of_type
from celltally.operators.ordered import with_window_columns, sum_before
from celltally.operators.skew import join_lookup
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sources.feed import Consumer, replay
from celltally.storage import cached
from celltally.streaming.lateness import with_retention_watermark

DAILY_ALLOWANCE_BYTES = 204_800
ALERT_PERCENTS = (50, 80, 100)

_ACCOUNT_DAY_KEYS = ["fromnumber", "usage_day"]


def find_threshold_crossings(
    usage: DataFrame, allowance: int, percents: Sequence[int]
) -> DataFrame:
    """Return the times at which each number's cumulative daily `bytes` reach each threshold.

    `usage` has one row per number, day and `enqueuedtime`. A row with a null timestamp holds usage from earlier
    micro-batches: it is counted first and never triggers an alert.
    """
    prior_bytes = coalesce_zero("before")
    threshold = col("level_percent") * lit(allowance).cast("long")
    return (
        with_window_columns(
            usage, _ACCOUNT_DAY_KEYS, ["enqueuedtime"], before=sum_before("bytes")
        )
        .filter(col("enqueuedtime").isNotNull())
        .withColumn("level_percent", explode(lit(list(percents))))
        .filter(
            (prior_bytes * 100 < threshold)
            & ((prior_bytes + col("bytes")) * 100 >= threshold)
        )
        .select(
            *_ACCOUNT_DAY_KEYS, "level_percent", col("enqueuedtime").alias("alert_time")
        )
    )


def run_allowance_alerts(
    spark: SparkSession,
    consumer: Consumer,
    path: str,
    allowance: int = DAILY_ALLOWANCE_BYTES,
    percents: Sequence[int] = ALERT_PERCENTS,
    retention_days: int | None = None,
) -> StreamingQuery:
    """Append each alert to the table at `path` in the micro-batch that triggers it. Days are based on enqueue time.

    Daily totals are held in Spark's state store. Each micro-batch emits its records and the totals they updated, and
    only records for numbers that crossed a threshold are sorted. Totals are retained indefinitely, so a lagging
    partition can't cause a duplicate alert. With `retention_days`, older days are evicted and trigger no more alerts.
    """
    if allowance <= 0:
        raise ValueError(f"the allowance must be positive, not {allowance}")
    alerts = MicroBatchLog(spark, path)
    records = decode_records_of_type(
        consumer.messages(spark), DATA, ["fromnumber", "bytes"], keep=["enqueuedtime"]
    )
    usage_records = records.filter(
        is_non_empty("fromnumber") & (col("bytes") > 0)
    ).select(
        "fromnumber",
        to_date("enqueuedtime").alias("usage_day"),
        "enqueuedtime",
        "bytes",
    )
    totals = (
        with_retention_watermark(usage_records, retention_days)
        .groupBy("fromnumber", window("enqueuedtime", "1 day"))
        .agg(F.sum("bytes").alias("total"))
        .select("fromnumber", to_date("window.start").alias("usage_day"), "total")
    )

    def crosses_threshold(percent: Column) -> Column:
        threshold = percent.cast("long") * allowance
        return (col("bytes") * 100 < threshold) & (col("total") * 100 >= threshold)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            prior_usage = (
                batch_df.groupBy(*_ACCOUNT_DAY_KEYS)
                .agg(
                    F.max("total").alias("total"),
                    (F.max("total") - F.sum("bytes")).alias("bytes"),
                )
                .filter(exists(lit(list(percents)), crosses_threshold))
                .drop("total")
            )
            new_usage = (
                batch_df.filter("total IS NULL")
                .groupBy(*_ACCOUNT_DAY_KEYS, "enqueuedtime")
                .agg(F.sum("bytes").alias("bytes"))
            )
            crossing_usage = join_lookup(
                new_usage,
                prior_usage.select(*_ACCOUNT_DAY_KEYS),
                _ACCOUNT_DAY_KEYS,
                "left_semi",
            )
            with cached(
                crossing_usage.unionByName(prior_usage, allowMissingColumns=True)
            ) as usage:
                alerts.append(
                    find_threshold_crossings(usage, allowance, percents), batch_id
                )

    combined = usage_records.unionByName(totals, allowMissingColumns=True)
    return consumer.run(
        combined.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def allowance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored feed and return its allowance alerts."""
    consumer, output = replay(spark, data_dir, "allowance")
    run_allowance_alerts(spark, consumer, output).awaitTermination()
    return MicroBatchLog(spark, output).read()
