"""Feed health reports: sequence gaps and message arrival lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis, when

from celltally.functions.records import has_time, coalesce_zero, sum_or_zero
from celltally.functions.times import LATENESS_SECONDS
from celltally.operators.copies import deduplicate_messages
from celltally.operators.decode import decode_records
from celltally.operators.ordered import with_window_columns, lag_value, sum_before
from celltally.operators.skew import join_group_totals
from celltally.sources.tables import read_table
from celltally.storage import truncate_lineage


def find_sequence_gaps(feed: DataFrame) -> DataFrame:
    """Return each partition's missing sequence number ranges, with the bounding enqueue times for a replay.

    Message n emits two boundaries, n and n + 1. Only the few boundaries with a message on just one side
    can be adjacent to a gap, so only those are sorted.
    """
    boundaries_expr = "stack(2, sequencenumber, NULL, enqueuedtime, try_add(sequencenumber, 1), enqueuedtime, NULL)"
    unmatched_boundaries = truncate_lineage(
        feed.selectExpr("partitionid", f"{boundaries_expr} AS (joint, below, above)")
        .groupBy("partitionid", "joint")
        .agg(F.max("below").alias("below"), F.max("above").alias("above"))
        .filter("joint IS NOT NULL AND (below IS NULL OR above IS NULL)")
    )
    window_columns = {
        "first_missing": lag_value("joint"),
        "enqueued_before": lag_value("below"),
    }
    gaps = with_window_columns(
        unmatched_boundaries, ["partitionid"], ["joint"], **window_columns
    )
    return gaps.filter(col("enqueued_before").isNotNull()).select(
        "partitionid",
        "first_missing",
        (col("joint") - 1).alias("last_missing"),
        (col("joint") - col("first_missing")).alias("missing"),
        "enqueued_before",
        col("above").alias("enqueued_after"),
    )


def compute_arrival_lags(
    feed: DataFrame, allowed_lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute event-to-enqueue lag statistics per tower, with counts of late and future-dated records.

    Percentiles are exact. They use cumulative counts over a lag histogram to avoid collecting all of a tower's lags.
    """
    records = decode_records(
        feed,
        ["towerid", "eventdate"],
        keep=["partitionid", "sequencenumber", "enqueuedtime"],
    )
    lag_ms = (unix_millis("enqueuedtime") - unix_millis("eventdate")).alias("lag")
    lags = deduplicate_messages(records.filter(has_time()), "towerid", lag_ms)
    histogram = truncate_lineage(
        lags.groupBy("towerid", "lag").agg(count("*").alias("messages"))
    )
    cumulative_counts = with_window_columns(
        histogram, ["towerid"], ["lag"], faster=sum_before("messages")
    )
    totals = histogram.groupBy("towerid").agg(F.sum("messages").alias("total"))
    lag, messages = col("lag"), col("messages")

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(
                (coalesce_zero("faster") + messages) * 100 >= col("total") * percent,
                lag,
            )
        )

    return (
        join_group_totals(cumulative_counts, totals, ["towerid"])
        .groupBy("towerid")
        .agg(
            F.sum(messages).alias("messages"),
            sum_or_zero(when(lag < 0, messages)).alias("early"),
            sum_or_zero(when(lag > allowed_lateness_seconds * 1000, messages)).alias(
                "late"
            ),
            compute_percentile(50).alias("median_lag_ms"),
            compute_percentile(99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_sequence_gaps` on the data in `data_dir`."""
    return find_sequence_gaps(read_table(spark, data_dir, "cdr_feed"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_arrival_lags` on the data in `data_dir`."""
    return compute_arrival_lags(read_table(spark, data_dir, "cdr_feed"))
