"""Estimate dropped calls per tower. Records have no termination cause, so immediate redials are used as a proxy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, count_if, unix_micros

from celltally.functions.records import CALL, has_time, has_two_parties, is_billing_type
from celltally.functions.times import MICROS_PER_SECOND
from celltally.operators.copies import deduplicate_records
from celltally.operators.ordered import with_window_columns, lag_value
from celltally.sources.tables import read_table


def compute_redial_rates(history: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Compute answered calls, redialled calls and the redial rate per tower.

    A call is redialled if the caller's next call to the same number starts within `max_gap_seconds` after it ends.
    """
    calls = deduplicate_records(
        history.filter(is_billing_type(CALL) & has_time() & has_two_parties()),
        "fromnumber",
        "tonumber",
        "towerid",
        "duration",
        "eventdate",
    )
    # Sort in reverse chronological order, so lag returns the next call for each caller and callee pair.
    with_sort_keys = calls.withColumns(
        {"age": -unix_micros("eventdate"), "tie": bitwise_not("recordid")}
    )
    with_next_call = with_window_columns(
        with_sort_keys,
        ["fromnumber", "tonumber"],
        ["age", "tie"],
        next_age=lag_value("age"),
    )
    gap_micros = (
        col("age") - col("next_age") - col("duration").cast("long") * MICROS_PER_SECOND
    )
    redial_count = count_if(gap_micros.between(0, max_gap_seconds * MICROS_PER_SECOND))
    return (
        with_next_call.filter(col("duration") > 0)
        .groupBy("towerid")
        .agg(
            count("*").alias("answered"),
            redial_count.alias("redialled"),
            (redial_count / count("*")).alias("rate"),
        )
    )


def tower_redial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_redial_rates` on the CDR history in `data_dir`."""
    return compute_redial_rates(read_table(spark, data_dir, "cdr_history"))
