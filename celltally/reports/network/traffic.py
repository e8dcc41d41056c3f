"""Traffic aggregations by tower, city and map grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    grouping,
    lit,
    to_date,
    when,
)

from celltally.functions.records import (
    call_seconds,
    data_bytes,
    has_time,
    has_tower,
    caller_or_null,
    positive,
    sum_or_zero,
)
from celltally.functions.times import hour_start
from celltally.operators.copies import deduplicate_records
from celltally.operators.enrich import get_tower_cities, get_tower_positions
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_tables

CELLS_PER_DEGREE = (1, 8, 64)


def roll_up_traffic(history: DataFrame, towers: DataFrame) -> DataFrame:
    """Aggregate traffic and exact distinct users at the daily 'tower', 'city' and 'day' grains, plus an 'all' total."""
    records = deduplicate_records(
        history.filter(has_time()),
        to_date("eventdate").alias("event_day"),
        "towerid",
        caller_or_null().alias("user"),
        call_seconds().alias("call_seconds"),
        data_bytes().alias("data_bytes"),
    )
    volume_aggs = [
        sum_or_zero(name).alias(name) for name in ("call_seconds", "data_bytes")
    ]
    # Pre-aggregate by user, because the rollup expands every input row into four.
    per_user = records.groupBy("event_day", "towerid", "user").agg(
        count("*").alias("records"), *volume_aggs
    )
    grain = (
        when(grouping("event_day") == 1, "all")
        .when(grouping("city") == 1, "day")
        .when(grouping("towerid") == 1, "city")
        .otherwise("tower")
    )
    # A rollup of empty input has no grand total, so add a zero-count row to guarantee one.
    placeholder_row = history.sparkSession.range(1).toDF("records")
    return (
        join_lookup(per_user, get_tower_cities(towers), "towerid")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("event_day", "city", "towerid")
        .agg(
            grain.alias("grain"),
            F.sum("records").alias("records"),
            count_distinct("user").alias("users"),
            *volume_aggs
        )
        .filter("records > 0 OR grain = 'all'")
        .select(
            "grain",
            "event_day",
            "city",
            "towerid",
            "records",
            "users",
            "call_seconds",
            "data_bytes",
        )
    )


def aggregate_traffic_by_grid_cell(
    history: DataFrame, towers: DataFrame, resolutions: Sequence[int] = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate hourly traffic by heat map grid cell at each of `resolutions`, given in cells per degree."""
    records = deduplicate_records(
        history.filter(has_time() & has_tower()),
        "towerid",
        hour_start("eventdate").alias("hour_start"),
        "bytes",
    )
    per_tower = records.groupBy("towerid", "hour_start").agg(
        count("*").alias("records"), sum_or_zero(positive("bytes")).alias("total_bytes")
    )
    resolution = col("cells_per_degree")
    return (
        join_lookup(per_tower, get_tower_positions(towers), "towerid", "inner")
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy(
            resolution,
            floor(col("position.longitude") * resolution).cast("int").alias("cell_x"),
            floor(col("position.latitude") * resolution).cast("int").alias("cell_y"),
            "hour_start",
        )
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("active_towers"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def network_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `roll_up_traffic` on the data in `data_dir`."""
    return roll_up_traffic(*read_tables(spark, data_dir, "cdr_history", "towers"))


def traffic_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `aggregate_traffic_by_grid_cell` on the data in `data_dir`."""
    return aggregate_traffic_by_grid_cell(
        *read_tables(spark, data_dir, "cdr_history", "towers")
    )
