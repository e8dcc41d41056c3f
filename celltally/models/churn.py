"""Predict which active subscribers will become inactive in the coming week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    log1p,
    unix_seconds,
    when,
)

from celltally.functions.records import is_non_empty
from celltally.functions.times import DAY_SECONDS, is_in_time_range
from celltally.models.risk import RiskModel
from celltally.operators.copies import deduplicate_records
from celltally.sources.tables import TRAINING_CUTOFF, read_table
from celltally.storage import truncate_lineage

LOOKBACK_DAYS = 14
HORIZON_DAYS = 7
_RECENT_DAYS = (2, 4, 7, LOOKBACK_DAYS)


def _aggregate_activity(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate each number's activity and churn label as of the cutoff (`days_back` 0) and one horizon earlier."""
    start = cutoff - timedelta(days=LOOKBACK_DAYS + HORIZON_DAYS)
    records_in_range = history.filter(
        is_non_empty("fromnumber")
        & is_in_time_range(
            "eventdate", start, timedelta(days=LOOKBACK_DAYS + 2 * HORIZON_DAYS)
        )
    )
    day_offset = (
        unix_seconds("eventdate") - int(cutoff.timestamp())
    ) / DAY_SECONDS + col("days_back")

    def is_in_lookback(days: int) -> Column:
        return (day_offset >= -days) & (day_offset < 0)

    return (
        deduplicate_records(records_in_range, "fromnumber", "eventdate")
        .withColumn("days_back", explode(lit([0, HORIZON_DAYS])))
        .groupBy("fromnumber", "days_back")
        .agg(
            *(
                count_if(is_in_lookback(days)).alias(f"last_{days}")
                for days in _RECENT_DAYS
            ),
            (-F.max(when(is_in_lookback(LOOKBACK_DAYS), day_offset))).alias(
                "silent_days"
            ),
            (-F.min(when(is_in_lookback(LOOKBACK_DAYS), day_offset))).alias(
                "known_days"
            ),
            (~bool_or((day_offset >= 0) & (day_offset < HORIZON_DAYS))).alias(
                "churned"
            ),
        )
        .filter(col(f"last_{LOOKBACK_DAYS}") > 0)
    )


def _build_features() -> dict[str, Column]:
    inactive_days = col("silent_days")
    daily_rate = col(f"last_{LOOKBACK_DAYS}") / (col("known_days") - inactive_days + 2)
    return {
        **{f"log_last_{days}": log1p(f"last_{days}") for days in _RECENT_DAYS},
        "log_silence": log1p(inactive_days),
        "log_records_missed": log1p(daily_rate * inactive_days),
    }


def score_churn(history: DataFrame, cutoff: datetime = TRAINING_CUTOFF) -> DataFrame:
    """Score the risk that each number active in the two weeks before `cutoff` has no records in the week after.

    The model is trained on features and labels as of one week earlier, so records from the cutoff onwards never leak
    into the scores. Those records only populate `churned`, the label used for evaluation.
    """
    activity = truncate_lineage(_aggregate_activity(history, cutoff))
    features = _build_features()
    model = RiskModel.fit(
        activity.filter(col("days_back") == HORIZON_DAYS), features, "churned"
    )
    return activity.filter(col("days_back") == 0).select(
        "fromnumber",
        col(f"last_{LOOKBACK_DAYS}").alias("recent_records"),
        "churned",
        model.risk(features).alias("risk"),
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `score_churn` on the CDR history in `data_dir`."""
    return score_churn(read_table(spark, data_dir, "cdr_history"))
