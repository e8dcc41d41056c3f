"""Roll up the hourly billing summaries to one row per subscriber and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_or, col, expr, make_date

from celltally.functions.records import sum_or_zero
from celltally.plans.cold import backfill
from celltally.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from celltally.sinks.hourly import hourly_table
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.archive import load_stored_archive
from celltally.sources.tables import read_tables
from celltally.storage import create_work_folder

DAILY_USAGE_SCHEMA = build_schema(
    billing_day=DATE,
    fromnumber=TEXT,
    active_hours=LONG,
    call_duration=LONG,
    sms_count=LONG,
    mb=DOUBLE,
    uri_cost=DOUBLE,
)


def roll_up_days(
    spark: SparkSession,
    hourly_path: str,
    daily_path: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Overwrite the daily partitions for `days` (default: all days in the hourly table) and return the daily table."""
    hourly_df = (
        hourly_table(spark, hourly_path)
        .read()
        .withColumn("billing_day", make_date("Year", "Month", "Day"))
    )
    if days is not None:
        hourly_df = hourly_df.filter(col("billing_day").isin(list(days)))
    daily_totals = hourly_df.groupBy(
        "billing_day", col("SubscriberNumber").alias("fromnumber")
    ).agg(
        # Count distinct hours with a bitmask to avoid a second shuffle.
        bit_count(bit_or(expr("shiftleft(1, Hour)")))
        .cast("long")
        .alias("active_hours"),
        sum_or_zero("CallDuration").alias("call_duration"),
        sum_or_zero("SMSCount").alias("sms_count"),
        sum_or_zero("MB").alias("mb"),
        sum_or_zero("URICost").alias("uri_cost"),
    )
    daily_table = PartitionedTable(
        spark, daily_path, DAILY_USAGE_SCHEMA, ["billing_day"]
    )
    daily_table.replace(daily_totals, [[day] for day in days or ()])
    return daily_table.read()


def daily_subscriber_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly billing table from the full archive in `data_dir`, then roll it up to daily totals."""
    work_dir = create_work_folder(spark, "daily")
    lookups = read_tables(spark, data_dir, "subscribers", "offers")
    backfill(load_stored_archive(spark, data_dir), *lookups, f"{work_dir}/hourly")
    return roll_up_days(spark, f"{work_dir}/hourly", f"{work_dir}/daily")
