"""SIM cloning indicators: signs that a phone number is in use on more than one handset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, unix_seconds

from celltally.functions.geo import distance_km
from celltally.functions.records import CALL, has_time, is_billing_type, is_non_empty
from celltally.functions.times import HOUR_SECONDS
from celltally.operators.copies import deduplicate_records
from celltally.operators.enrich import get_tower_positions
from celltally.operators.ordered import with_window_columns, max_before
from celltally.operators.skew import join_lookup
from celltally.reports.network.mobility import build_tower_transitions
from celltally.sources.tables import read_table, read_tables
from celltally.storage import truncate_lineage


def detect_impossible_travel(
    history: DataFrame, towers: DataFrame, min_km: float = 50, max_kmh: float = 900
) -> DataFrame:
    """Return records more than `min_km` from the number's previous record that imply a speed above `max_kmh`."""
    positions = truncate_lineage(get_tower_positions(towers))
    located_records = join_lookup(history, positions, "towerid", "left_semi")
    transitions = build_tower_transitions(located_records).filter(
        "towerid != previous_towerid"
    )
    with_positions = join_lookup(
        join_lookup(transitions, positions, "towerid"),
        positions.toDF("previous_towerid", "origin"),
        "previous_towerid",
    )
    distance = distance_km(col("origin"), col("position"))
    return with_positions.filter(
        (distance > min_km) & (distance * HOUR_SECONDS > max_kmh * col("gap_seconds"))
    ).select(
        "recordid",
        "fromnumber",
        "eventdate",
        "towerid",
        "previous_recordid",
        "previous_towerid",
        distance.alias("distance_km"),
        "gap_seconds",
    )


def detect_overlapping_calls(history: DataFrame) -> DataFrame:
    """Return phone numbers with overlapping calls, along with their billed seconds and wall-clock busy seconds.

    Each call is compared only with the maximum end time of the preceding calls, which avoids a self-join.
    """
    answered = history.filter(
        is_billing_type(CALL)
        & has_time()
        & is_non_empty("fromnumber")
        & (col("duration") > 0)
    )
    calls = deduplicate_records(
        answered, "fromnumber", unix_seconds("eventdate").alias("start"), "duration"
    )
    start = col("start")
    busy_until = col("busy_until")
    end = start + col("duration")
    timeline = with_window_columns(
        calls, ["fromnumber"], ["start", "recordid"], busy_until=max_before(end)
    )
    return (
        timeline.groupBy("fromnumber")
        .agg(
            count("*").alias("calls"),
            count_if(start < busy_until).alias("overlapping"),
            F.sum("duration").alias("billed_seconds"),
            F.sum(greatest(end, busy_until) - greatest(start, busy_until)).alias(
                "busy_seconds"
            ),
        )
        .filter(col("overlapping") > 0)
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `detect_impossible_travel` on the data in `data_dir`."""
    return detect_impossible_travel(
        *read_tables(spark, data_dir, "cdr_history", "towers")
    )


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `detect_overlapping_calls` on the data in `data_dir`."""
    return detect_overlapping_calls(read_table(spark, data_dir, "cdr_history"))
