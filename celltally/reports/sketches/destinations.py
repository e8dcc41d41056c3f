"""Heavy hitters among call, SMS and data destinations, estimated in one pass with bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id, when

from celltally.functions.records import (
    BILLABLE_TYPES,
    DATA,
    is_billing_type,
    is_non_empty,
)
from celltally.sources.tables import read_table

_MERGE_GROUPS = 256


def estimate_heavy_hitters(history: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every destination with at least `min_share` of its billing type's rows, and none below half that share.

    Each task builds a frequent-items sketch with an error below a quarter of `min_share`. The sketches are merged
    in two stages, so that no single task has to merge a sketch from every file split.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    destination = when(is_billing_type(DATA), col("uri")).otherwise(col("tonumber"))
    sketches = (
        history.filter(is_billing_type(*BILLABLE_TYPES) & is_non_empty(destination))
        .select(
            "billingtype",
            destination.alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("billingtype", "group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        )
        .groupBy("billingtype")
        .agg(
            F.sum("rows").alias("type_records"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    return (
        sketches.select("*", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * min_share * col("type_records"))
        .select(
            "billingtype",
            col("item").alias("destination"),
            col("count").alias("records"),
            "type_records",
        )
    )


def heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_heavy_hitters` on the data in `data_dir`."""
    return estimate_heavy_hitters(read_table(spark, data_dir, "cdr_history"))
