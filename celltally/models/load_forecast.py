"""Forecast each tower's hourly record count for the next week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    posexplode,
    timestamp_add,
    weekday,
    when,
)

from celltally.functions.records import sum_or_zero
from celltally.functions.times import to_local_time
from celltally.reports.network.capacity import compute_hourly_load
from celltally.sources.tables import TRAINING_CUTOFF, read_table
from celltally.storage import truncate_lineage

WEEK_HOURS = 168

# Prior strength: at this many records, a tower's own seasonality has the same weight as the network's.
_PRIOR_RECORDS = 4


def forecast_week(
    history: DataFrame, cutoff: datetime = TRAINING_CUTOFF, weeks: int = 3
) -> DataFrame:
    """Forecast the record count per tower and hour for the week from `cutoff`, trained on the `weeks` before it.

    A tower's weekly volume is distributed by the network's weekly seasonality, then corrected for the tower's
    deviation from it by hour of day and day type (weekday or weekend). Most towers have too little traffic to estimate
    their own seasonality reliably, so the correction factor is shrunk towards 1. `actual` and `last_week` are
    included for evaluation.
    """
    week = floor(col("hour") / WEEK_HOURS)
    records = col("records")
    counts = truncate_lineage(
        compute_hourly_load(history, cutoff - timedelta(weeks=weeks), 7 * (weeks + 1))
        .groupBy("towerid", (col("hour") % WEEK_HOURS).alias("hour"))
        .agg(
            sum_or_zero(when(week < weeks, records)).alias("seen"),
            sum_or_zero(when(week == weeks - 1, records)).alias("last_week"),
            sum_or_zero(when(week == weeks, records)).alias("actual"),
        )
    )
    network_counts = dict(counts.groupBy("hour").agg(F.sum("seen")).collect())
    seasonality = [
        (network_counts.get(hour, 0) + 1) / (sum(network_counts.values()) + WEEK_HOURS)
        for hour in range(WEEK_HOURS)
    ]
    tower_hours = (
        counts.groupBy("towerid")
        .agg(F.sum("seen").alias("volume"))
        .filter(col("volume") > 0)
        .select(
            "towerid", "volume", posexplode(lit(seasonality)).alias("hour", "share")
        )
        .join(counts, ["towerid", "hour"], "left")
        .fillna(0, ["seen", "last_week", "actual"])
        .withColumn("hour_start", timestamp_add("HOUR", col("hour"), lit(cutoff)))
    )
    local_time = to_local_time("hour_start")
    time_slot_window = Window.partitionBy(
        "towerid", F.hour(local_time), weekday(local_time) < 5
    )
    expected = col("volume") * col("share")
    correction = (F.sum("seen").over(time_slot_window) + _PRIOR_RECORDS) / (
        F.sum(expected).over(time_slot_window) + _PRIOR_RECORDS
    )
    forecast = F.round(expected * correction / weeks, 6)
    return tower_hours.select(
        "towerid", "hour_start", "actual", "last_week", forecast.alias("forecast")
    )


def tower_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `forecast_week` on the CDR history in `data_dir`."""
    return forecast_week(read_table(spark, data_dir, "cdr_history"))
