"""Weekly cohort retention of phone numbers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
)

from celltally.functions.records import BILLABLE_TYPES, is_billing_type, is_non_empty
from celltally.functions.times import (
    DAY_SECONDS,
    count_intervals_since,
    is_in_time_range,
)
from celltally.sources.tables import HISTORY_START, HISTORY_WEEKS, read_table

_MAX_WEEKS = 64


def compute_cohort_retention(
    history: DataFrame, start: datetime = HISTORY_START, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Group numbers into cohorts by first active week since `start`, and compute each cohort's weekly retention.

    Each number's active weeks are aggregated into a bitmask, so duplicates need no separate deduplication shuffle.
    """
    if not 0 < weeks <= _MAX_WEEKS:
        raise ValueError(
            f"cohorts can be followed for 1 to {_MAX_WEEKS} weeks, not {weeks}"
        )
    subscriber_activity = (
        history.filter(
            is_non_empty("fromnumber")
            & is_billing_type(*BILLABLE_TYPES)
            & is_in_time_range("eventdate", start, timedelta(weeks=weeks))
        )
        .withColumn("week", count_intervals_since(start, "eventdate", 7 * DAY_SECONDS))
        .groupBy("fromnumber")
        .agg(
            F.min("week").alias("cohort"),
            bit_or(expr("shiftleft(1L, week)")).alias("active_weeks"),
        )
    )
    active_count = count_if(bit_get("active_weeks", "week") == 1)
    return (
        subscriber_activity.withColumn(
            "week", explode(sequence("cohort", lit(weeks - 1)))
        )
        .groupBy(
            date_add(lit(start.date()), col("cohort") * 7).alias("cohort_week"),
            (col("week") - col("cohort")).alias("weeks_later"),
        )
        .agg(
            count("*").alias("cohort_size"),
            active_count.alias("active"),
            (active_count / count("*")).alias("retention"),
        )
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_cohort_retention` on the data in `data_dir`."""
    return compute_cohort_retention(read_table(spark, data_dir, "cdr_history"))
