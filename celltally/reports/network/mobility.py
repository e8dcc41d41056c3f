"""Subscriber mobility: tower handovers and commuter flows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    struct,
    unix_micros,
    weekday,
    when,
)

from celltally.functions.records import has_time, has_tower, is_non_empty
from celltally.functions.times import LOCAL_OFFSET, MICROS_PER_SECOND, to_local_time
from celltally.operators.copies import deduplicate_records
from celltally.operators.enrich import get_tower_cities
from celltally.operators.ordered import with_window_columns, lag_value
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table, read_tables
from celltally.storage import truncate_lineage


def _get_location_records(history: DataFrame) -> DataFrame:
    location_records = history.filter(
        has_tower() & has_time() & is_non_empty("fromnumber")
    )
    return deduplicate_records(location_records, "fromnumber", "eventdate", "towerid")


def build_tower_transitions(history: DataFrame) -> DataFrame:
    """Deduplicate records and add `previous_recordid`, `previous_towerid` and `gap_seconds` within each number."""
    lag_columns = {
        f"previous_{name}": lag_value(name)
        for name in ("recordid", "towerid", "eventdate")
    }
    order_by = ["eventdate", "recordid"]
    transitions = with_window_columns(
        _get_location_records(history), ["fromnumber"], order_by, **lag_columns
    )
    return transitions.withColumn(
        "gap_seconds",
        (unix_micros("eventdate") - unix_micros("previous_eventdate"))
        / MICROS_PER_SECOND,
    )


def count_handovers(history: DataFrame, max_gap_seconds: float = 600) -> DataFrame:
    """Count handovers per tower pair. Shares sum to 1 for each source tower.

    A handover is two consecutive records for a number at different towers, at most `max_gap_seconds` apart.
    """
    is_handover = (col("towerid") != col("previous_towerid")) & (
        col("gap_seconds") <= max_gap_seconds
    )
    tower_pairs = truncate_lineage(
        build_tower_transitions(history)
        .filter(is_handover)
        .groupBy(
            col("previous_towerid").alias("from_tower"),
            col("towerid").alias("to_tower"),
        )
        .agg(count("*").alias("moves"), count_distinct("fromnumber").alias("users"))
    )
    outbound_totals = tower_pairs.groupBy("from_tower").agg(
        F.sum("moves").alias("leaving")
    )
    return join_lookup(tower_pairs, outbound_totals, "from_tower").selectExpr(
        *tower_pairs.columns, "moves / leaving AS share"
    )


def compute_commuter_flows(
    history: DataFrame, towers: DataFrame, utc_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Count users by home city and work city, including those who live and work in the same city.

    A number's home tower is its most frequent tower from 20:00 to 07:00 local time, and its work tower is the most
    frequent from 09:00 to 17:00 on weekdays. Ties go to the lowest tower ID.
    """
    local_time = to_local_time("eventdate", utc_offset)
    tower_activity = (
        _get_location_records(history)
        .groupBy("fromnumber", "towerid")
        .agg(
            count_if(~hour(local_time).between(7, 19)).alias("nights"),
            count_if(hour(local_time).between(9, 16) & (weekday(local_time) < 5)).alias(
                "workdays"
            ),
        )
    )

    def get_most_frequent_tower(count_column: str) -> Column:
        return F.min(
            when(col(count_column) > 0, struct(-col(count_column), "towerid"))
        )["towerid"]

    commuters = (
        tower_activity.groupBy("fromnumber")
        .agg(
            get_most_frequent_tower("nights").alias("home"),
            get_most_frequent_tower("workdays").alias("work"),
        )
        .dropna(subset=["home", "work"])
    )
    cities = get_tower_cities(towers)
    return (
        join_lookup(
            join_lookup(commuters, cities.toDF("home", "home_city"), "home"),
            cities.toDF("work", "work_city"),
            "work",
        )
        .groupBy("home_city", "work_city")
        .agg(
            count("*").alias("users"),
            count_if(col("home") == col("work")).alias("same_tower"),
        )
    )


def tower_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_handovers` on the CDR history in `data_dir`."""
    return count_handovers(read_table(spark, data_dir, "cdr_history"))


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_commuter_flows` on the tables in `data_dir`."""
    return compute_commuter_flows(
        *read_tables(spark, data_dir, "cdr_history", "towers")
    )
