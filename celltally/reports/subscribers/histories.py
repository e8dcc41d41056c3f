"""Device and data plan history for each phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celltally.functions.records import has_device, has_time, is_non_empty
from celltally.operators.accounts import build_plan_timeline
from celltally.operators.copies import deduplicate_records
from celltally.operators.ordered import collapse_runs
from celltally.sources.tables import read_table, read_tables


def build_device_runs(history: DataFrame) -> DataFrame:
    """Collapse a number's consecutive records on one device into one row. Returning to a device starts a new run."""
    valid_records = history.filter(
        has_time() & is_non_empty("fromnumber") & has_device()
    )
    records = deduplicate_records(valid_records, "fromnumber", "eventdate", "imei")
    return collapse_runs(
        records, "fromnumber", ["eventdate", "recordid"], "imei"
    ).select(
        "fromnumber",
        "run_no",
        col("value").alias("imei"),
        col("previous_value").alias("previous_imei"),
        col("first_time").alias("first_seen"),
        col("last_time").alias("last_seen"),
        col("rows").alias("records"),
    )


def build_plan_periods(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per continuous period a number is active on one plan (SCD Type 2). Null bounds are open-ended."""
    return collapse_runs(
        build_plan_timeline(subscribers, changes),
        "subscribernumber",
        ["since"],
        "account",
    ).select(
        "subscribernumber",
        col("run_no").alias("period_no"),
        "value.dataplan",
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_device_runs` on the data in `data_dir`."""
    return build_device_runs(read_table(spark, data_dir, "cdr_history"))


def subscriber_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_plan_periods` on the data in `data_dir`."""
    return build_plan_periods(
        *read_tables(spark, data_dir, "subscribers", "subscriber_changes")
    )
