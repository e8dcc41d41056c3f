"""Approximate percentiles of call duration and data volume per tower."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, percentile_approx

from celltally.functions.records import (
    CALL,
    DATA,
    call_seconds,
    data_bytes,
    is_billing_type,
)
from celltally.sources.tables import read_table

PERCENTILES = (50, 90, 99)


def estimate_percentiles(history: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles of positive call durations and byte counts per tower.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], round(1 / rank_error)
    )
    return (
        history.filter(is_billing_type(CALL, DATA))
        .withColumn("value", coalesce(call_seconds(), data_bytes()))
        .filter(col("value").isNotNull())
        .groupBy("towerid", "billingtype")
        .agg(
            count("*").alias("records"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
            F.max("value").alias("largest"),
        )
    )


def usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_percentiles` on the data in `data_dir`."""
    return estimate_percentiles(read_table(spark, data_dir, "cdr_history"))
