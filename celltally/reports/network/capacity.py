"""Peak load per tower, for capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    transform,
    try_element_at,
    unix_micros,
    unix_seconds,
    when,
)

from celltally.functions.records import (
    CALL,
    has_time,
    has_tower,
    is_billing_type,
    coalesce_zero,
)
from celltally.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    count_intervals_since,
    is_in_time_range,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.ordered import with_window_columns, sum_before
from celltally.sources.tables import HISTORY_START, HISTORY_WEEKS, read_table


def _get_answered_calls(history: DataFrame) -> DataFrame:
    answered = history.filter(
        is_billing_type(CALL) & has_tower() & has_time() & (col("duration") > 0)
    )
    return deduplicate_records(answered, "towerid", "eventdate", "duration")


def find_busiest_hours(
    history: DataFrame, max_call_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return each tower's daily busy hour by call seconds, with its load in erlangs. Ties go to the earliest hour.

    A call's duration is split across the clock hours it spans. Calls longer than `max_call_seconds` are treated as
    stuck connections and excluded.
    """
    call_start = unix_seconds("eventdate")
    call_end = call_start + col("duration")
    hour_start = col("hour") * HOUR_SECONDS
    hourly_traffic = (
        _get_answered_calls(history.filter(col("duration") <= max_call_seconds))
        .withColumn(
            "hour",
            explode(
                sequence(
                    floor(call_start / HOUR_SECONDS),
                    floor((call_end - 1) / HOUR_SECONDS),
                )
            ),
        )
        .groupBy("towerid", "hour")
        .agg(
            F.sum(
                least(call_end, hour_start + HOUR_SECONDS)
                - greatest(call_start, hour_start)
            ).alias("seconds")
        )
    )
    return hourly_traffic.groupBy(
        "towerid", to_date(timestamp_seconds(hour_start)).alias("traffic_day")
    ).agg(
        max_by(timestamp_seconds(hour_start), struct("seconds", -hour_start)).alias(
            "busy_hour"
        ),
        F.max("seconds").alias("busy_seconds"),
        (F.max("seconds") / HOUR_SECONDS).alias("erlangs"),
        F.sum("seconds").alias("day_seconds"),
    )


def compute_peak_concurrency(history: DataFrame) -> DataFrame:
    """Compute each tower's peak number of concurrent calls and the time it was first reached.

    Uses a running sum of call starts (+1) and ends (-1), netted per timestamp, to avoid a self-join.
    """
    call_end = timestamp_micros(
        unix_micros("eventdate") + col("duration").cast("long") * MICROS_PER_SECOND
    )
    call_events = array(
        struct(col("eventdate").alias("instant"), lit(1).alias("change")),
        struct(call_end.alias("instant"), lit(-1).alias("change")),
    )
    deltas = (
        _get_answered_calls(history)
        .select("towerid", inline(call_events))
        .groupBy("towerid", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    concurrent_calls = coalesce_zero("before") + col("change")
    return (
        with_window_columns(
            deltas, ["towerid"], ["instant"], before=sum_before("change")
        )
        .filter(col("starts") > 0)
        .groupBy("towerid")
        .agg(
            F.sum("starts").alias("calls"),
            F.max(concurrent_calls).alias("peak_calls"),
            min_by("instant", struct(-concurrent_calls, "instant")).alias("peak_at"),
        )
    )


def compute_hourly_load(history: DataFrame, start: datetime, days: int) -> DataFrame:
    """Count `records` per tower and `hour` (an offset from `start`). Hours without records are omitted."""
    in_range = history.filter(
        has_tower() & is_in_time_range("eventdate", start, timedelta(days=days))
    )
    records = deduplicate_records(
        in_range,
        "towerid",
        count_intervals_since(start, "eventdate", HOUR_SECONDS).alias("hour"),
    )
    return records.groupBy("towerid", "hour").agg(count("*").alias("records"))


def detect_load_anomalies(
    history: DataFrame,
    start: datetime = HISTORY_START,
    days: int = 7 * HISTORY_WEEKS,
    factor: float = 3,
    margin: float = 5,
) -> DataFrame:
    """Return the hours when a tower's load was far above ('surge') or below ('drop') its median for that hour of day.

    An hour is anomalous if one value exceeds `factor` times the other, plus `margin`. Hours without records count as 0.
    """
    day = floor(col("hour") / 24).cast("int")
    day_offsets = sequence(lit(0), lit(days - 1))
    sorted_counts = sort_array("counts")
    record_count = col("records")
    median = col("usual")
    anomaly_type = when(record_count > factor * median + margin, "surge").when(
        median > factor * record_count + margin, "drop"
    )
    hour_offset = col("day") * 24 + col("hour_of_day")
    return (
        compute_hourly_load(history, start, days)
        .groupBy("towerid", (col("hour") % 24).alias("hour_of_day"))
        .agg(map_from_entries(collect_list(struct(day, "records"))).alias("by_day"))
        .withColumn(
            "counts",
            transform(
                day_offsets,
                lambda day_offset: coalesce_zero(try_element_at("by_day", day_offset)),
            ),
        )
        .withColumn(
            "usual", (sorted_counts[(days - 1) // 2] + sorted_counts[days // 2]) / 2
        )
        .select(
            "towerid",
            "hour_of_day",
            "usual",
            posexplode("counts").alias("day", "records"),
        )
        .filter(anomaly_type.isNotNull())
        .select(
            "towerid",
            timestamp_add("HOUR", hour_offset, lit(start)).alias("hour_start"),
            anomaly_type.alias("kind"),
            "records",
            "usual",
        )
    )


def tower_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_busiest_hours` on the CDR history in `data_dir`."""
    return find_busiest_hours(read_table(spark, data_dir, "cdr_history"))


def tower_peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_peak_concurrency` on the CDR history in `data_dir`."""
    return compute_peak_concurrency(read_table(spark, data_dir, "cdr_history"))


def tower_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `detect_load_anomalies` on the CDR history in `data_dir`."""
    return detect_load_anomalies(read_table(spark, data_dir, "cdr_history"))
