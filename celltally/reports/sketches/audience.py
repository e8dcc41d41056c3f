"""Rolling weekly distinct visitors for each site in the websites table, estimated from stored daily sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    unix_date,
)

from celltally.functions.records import DATA, has_time, is_billing_type, is_non_empty
from celltally.operators.skew import join_lookup
from celltally.schemas import BINARY, DATE, TEXT, build_schema
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.tables import read_tables
from celltally.storage import truncate_lineage, create_work_folder

# 2^13 registers: at most 8 KiB per site and day, for a standard error of about 1.1%.
_SKETCH_BITS = 13
_DAILY_SKETCH_SCHEMA = build_schema(uri=TEXT, event_day=DATE, visitors=BINARY)


def store_daily_sketches(
    history: DataFrame, websites: DataFrame, table_path: str
) -> DataFrame:
    """Upsert one HyperLogLog sketch per site and day from `history`, and return the updated table.

    New sketches are merged with the stored ones, so late-arriving records are supported and reruns are idempotent.
    """
    visits = history.filter(
        is_billing_type(DATA) & has_time() & is_non_empty("fromnumber")
    )
    table = PartitionedTable(
        history.sparkSession, table_path, _DAILY_SKETCH_SCHEMA, ["event_day"]
    )
    table.recover()
    new_sketches = truncate_lineage(
        join_lookup(visits, websites.select("uri"), "uri", "left_semi")
        .groupBy("uri", to_date("eventdate").alias("event_day"))
        .agg(hll_sketch_agg("fromnumber", _SKETCH_BITS).alias("visitors"))
    )
    stored_sketches = table.read(
        new_sketches.select(col("event_day").cast("string")).distinct().collect()
    )
    merged = (
        new_sketches.unionByName(stored_sketches)
        .groupBy("uri", "event_day")
        .agg(hll_union_agg("visitors").alias("visitors"))
    )
    table.rewrite(merged)
    return table.read()


def estimate_rolling_audience(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing `window_days` visitors for each site and active day, using only the sketches."""
    rolling_window = (
        Window.partitionBy("uri")
        .orderBy(unix_date("event_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "uri",
        "event_day",
        count("*").over(rolling_window).cast("int").alias("active_days"),
        hll_sketch_estimate("visitors").alias("day_visitors"),
        hll_sketch_estimate(hll_union_agg("visitors").over(rolling_window)).alias(
            "week_visitors"
        ),
    )


def site_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new sketch table from the history in `data_dir` and return its rolling audience estimates."""
    history, websites = read_tables(spark, data_dir, "cdr_history", "websites")
    return estimate_rolling_audience(
        store_daily_sketches(history, websites, create_work_folder(spark, "audience"))
    )
