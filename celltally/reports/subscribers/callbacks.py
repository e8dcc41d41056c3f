"""Callback attribution for missed calls, used to detect one-ring (Wangiri) fraud."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from celltally.functions.records import (
    CALL,
    has_time,
    has_two_parties,
    is_finite,
    is_billing_type,
    sum_or_zero,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.ordered import latest, with_window_columns
from celltally.sources.tables import read_table


def attribute_callbacks(
    history: DataFrame, attribution_window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Aggregate each caller's missed calls and targets, with the answered callbacks and their charges.

    A callback must follow a missed call within `attribution_window`. Each caller-target pair's calls are ordered
    on one timeline, so a callback counts once regardless of how many missed calls preceded it.
    """
    is_unanswered = col("duration") == 0
    calls = deduplicate_records(
        history.filter(
            is_billing_type(CALL)
            & has_time()
            & has_two_parties()
            & (col("duration") >= 0)
        ),
        when(is_unanswered, col("fromnumber"))
        .otherwise(col("tonumber"))
        .alias("caller"),
        when(is_unanswered, col("tonumber"))
        .otherwise(col("fromnumber"))
        .alias("target"),
        "eventdate",
        is_unanswered.alias("missed"),
        when(is_finite("cost"), col("cost")).alias("cost"),
    )
    is_missed = col("missed")
    event_time = col("eventdate")
    timeline = with_window_columns(
        calls,
        ["caller", "target"],
        ["eventdate", "missed"],
        rung_at=latest(when(is_missed, event_time)),
    )
    is_callback = ~is_missed & (event_time <= col("rung_at") + lit(attribution_window))
    return (
        timeline.filter(is_missed | is_callback)
        .groupBy("caller")
        .agg(
            count_if(is_missed).alias("missed_calls"),
            count_distinct("target").alias("targets"),
            count_if(~is_missed).alias("callbacks"),
            sum_or_zero(when(~is_missed, col("cost"))).alias("callback_charges"),
        )
    )


def missed_call_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `attribute_callbacks` on the data in `data_dir`."""
    return attribute_callbacks(read_table(spark, data_dir, "cdr_history"))
