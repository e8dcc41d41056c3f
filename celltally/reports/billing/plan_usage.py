"""Usage attributed to each subscriber's data plan as of the event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_date

from celltally.functions.records import (
    BILLABLE_TYPES,
    has_time,
    is_billing_type,
    caller_or_null,
    positive,
    sum_or_zero,
)
from celltally.operators.accounts import build_plan_timeline
from celltally.operators.copies import deduplicate_records
from celltally.operators.ordered import latest, with_window_columns
from celltally.sources.tables import read_tables


def with_point_in_time_plan(
    records: DataFrame, subscribers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the caller's `dataplan` as of each record's `eventdate`, or null if the account was closed at that time.

    This as-of join unions records and plan changes into one sorted timeline. For a number with N records and M
    changes it processes N + M rows, whereas a range join would compare N * M pairs.
    """
    plan_events = build_plan_timeline(subscribers, changes).select(
        col("subscribernumber").alias("fromnumber"),
        col("since").alias("eventdate"),
        lit(False).alias("is_record"),
        struct("account.dataplan").alias("setting"),
    )
    timeline = records.withColumn("is_record", lit(True)).unionByName(
        plan_events, allowMissingColumns=True
    )
    order_by = ["eventdate", "is_record"]
    forward_filled = with_window_columns(
        timeline, ["fromnumber"], order_by, then=latest("setting")
    )
    return forward_filled.filter("is_record").select(*records.columns, "then.dataplan")


def aggregate_daily_plan_usage(
    history: DataFrame, subscribers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate record count, distinct users, seconds and bytes by day, data plan and billing type."""
    billable = history.filter(has_time() & is_billing_type(*BILLABLE_TYPES))
    records = deduplicate_records(
        billable, "fromnumber", "eventdate", "billingtype", "duration", "bytes"
    )
    return (
        with_point_in_time_plan(records, subscribers, changes)
        .groupBy(to_date("eventdate").alias("event_day"), "dataplan", "billingtype")
        .agg(
            count("*").alias("records"),
            count_distinct(caller_or_null()).alias("users"),
            sum_or_zero(positive("duration")).alias("total_duration"),
            sum_or_zero(positive("bytes")).alias("total_bytes"),
        )
    )


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `aggregate_daily_plan_usage` on the tables in `data_dir`."""
    return aggregate_daily_plan_usage(
        *read_tables(
            spark, data_dir, "cdr_history", "subscribers", "subscriber_changes"
        )
    )
