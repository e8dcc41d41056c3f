"""Unsupervised anomaly detection that scores each subscriber's daily usage against their own baseline.

A stolen phone or a hijacked SIM shows as a day with more calls, spending or novel contacts than its owner ever has.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_samp,
    when,
)

from celltally.functions.rating import BYTES_PER_MB
from celltally.functions.records import (
    CALL,
    SMS,
    USAGE_MEASURES,
    has_device,
    has_time,
    is_finite,
    is_billing_type,
    is_non_empty,
    positive,
    sum_or_zero,
    build_usage_aggregates,
)
from celltally.functions.times import to_local_time, is_in_time_range
from celltally.operators.copies import deduplicate_records
from celltally.operators.skew import join_lookup
from celltally.sources.tables import HISTORY_START, HISTORY_WEEKS, read_table
from celltally.storage import truncate_lineage, materialize

_NOVELTY_SIGNALS = ("strange_contacts", "strange_towers", "strange_devices")
SIGNALS = (*USAGE_MEASURES, "charge", "night_records", *_NOVELTY_SIGNALS)

# Amounts have long tails. The square root of an amount in these units behaves much like a count.
_AMOUNT_UNITS = {"call_seconds": 60, "data_bytes": BYTES_PER_MB, "charge": 0.1}

# Prior strengths for mean and dispersion: at this many days, a number's own data has the same weight as the prior.
_MEAN_PRIOR_DAYS = 1
_DISPERSION_PRIOR_DAYS = 7


def compute_daily_signals(history: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` per number and active day.

    A contact, tower or device is novel (`strange_*`) if it appears on only one of the number's days.
    """
    records = history.filter(is_non_empty("fromnumber") & has_time()).withColumn(
        "usage_day", to_date("eventdate")
    )
    at_night = (hour(to_local_time("eventdate")) < 6).alias("at_night")
    daily_usage = (
        deduplicate_records(
            records,
            "fromnumber",
            "usage_day",
            at_night,
            "billingtype",
            "duration",
            "bytes",
            "cost",
        )
        .groupBy("fromnumber", "usage_day")
        .agg(
            count("*").alias("records"),
            *build_usage_aggregates(),
            sum_or_zero(when(is_finite("cost"), positive("cost"))).alias("charge"),
            count_if("at_night").alias("night_records"),
        )
    )
    entity_ids = array(
        when(is_billing_type(CALL, SMS), col("tonumber")),
        "towerid",
        when(has_device(), col("imei")),
    )
    novelty_counts = (
        records.select(
            "fromnumber", "usage_day", posexplode(entity_ids).alias("kind", "value")
        )
        .filter(is_non_empty("value"))
        .groupBy("fromnumber", "kind", "value")
        .agg(
            F.min("usage_day").alias("usage_day"), F.max("usage_day").alias("last_day")
        )
        .filter("usage_day = last_day")
        .groupBy("fromnumber", "usage_day")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(_NOVELTY_SIGNALS)
            )
        )
    )
    return daily_usage.join(novelty_counts, ["fromnumber", "usage_day"], "left").fillna(
        0, list(_NOVELTY_SIGNALS)
    )


def score_days(
    history: DataFrame,
    threshold: float = 6.0,
    start: datetime = HISTORY_START,
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Return one row per number and active day, with a `score` of how far the day exceeds the number's other days.

    Each signal is modelled as an overdispersed Poisson count with a leave-one-out mean and dispersion, so an anomalous
    day can't inflate its own baseline. For numbers with few days, both are shrunk towards the population averages.
    The score is the L2 norm of the excesses, each in standard deviations; `top_signal` names the largest, with its
    `observed` and `usual` value. Records dated outside the `weeks` from `start` are treated as clock errors and
    excluded from both scoring and the baseline.
    """
    history = history.filter(
        is_in_time_range("eventdate", start, timedelta(weeks=weeks))
    )
    daily_signals = truncate_lineage(
        compute_daily_signals(history).withColumns(
            {f"level_{name}": _scale_signal(name) for name in SIGNALS}
        )
    )
    subscriber_stats = materialize(
        daily_signals.groupBy("fromnumber").agg(
            count("*").alias("days"),
            *(F.sum(f"level_{name}").alias(f"sum_{name}") for name in SIGNALS),
            *(
                F.sum(col(f"level_{name}") ** 2).alias(f"squares_{name}")
                for name in SIGNALS
            ),
            *(
                try_divide(var_samp(f"level_{name}"), avg(f"level_{name}")).alias(name)
                for name in SIGNALS
            ),
        )
    )
    priors = subscriber_stats.selectExpr(
        *(f"array(avg(sum_{name} / days), avg({name}))" for name in SIGNALS)
    ).first()
    excess_deviances = {
        name: _compute_excess_deviance(name, mean or 0.0, dispersion or 1.0)
        for name, (mean, dispersion) in zip(SIGNALS, priors)
    }
    score = F.round(sqrt(sum(col(name)["squared"] for name in SIGNALS)), 4)
    return (
        join_lookup(daily_signals, subscriber_stats.drop(*SIGNALS), "fromnumber")
        .withColumns(excess_deviances)
        .withColumns({"score": score, "top": when(score > 0, greatest(*SIGNALS))})
        .select(
            "fromnumber",
            "usage_day",
            "records",
            (col("days") - 1).alias("baseline_days"),
            "score",
            (col("score") >= threshold).alias("unusual"),
            col("top.signal").alias("top_signal"),
            F.round("top.observed", 4).alias("observed"),
            F.round("top.usual", 4).alias("usual"),
        )
    )


def _scale_signal(name: str) -> Column:
    return (
        sqrt(col(name) / _AMOUNT_UNITS[name])
        if name in _AMOUNT_UNITS
        else col(name).cast("double")
    )


def _compute_excess_deviance(
    name: str, prior_mean: float, prior_dispersion: float
) -> Column:
    """Compute a signal's excess over its baseline as Poisson deviance divided by dispersion; 0 if there is none."""
    scaled_value = col(f"level_{name}")
    baseline_days = col("days") - 1
    total = col(f"sum_{name}") - scaled_value
    sum_squares = col(f"squares_{name}") - scaled_value * scaled_value
    mean = (total + _MEAN_PRIOR_DAYS * prior_mean) / (baseline_days + _MEAN_PRIOR_DAYS)
    pearson_chi2 = sum_squares / mean - 2 * total + baseline_days * mean
    dispersion = (pearson_chi2 + _DISPERSION_PRIOR_DAYS * prior_dispersion) / (
        baseline_days + _DISPERSION_PRIOR_DAYS
    )
    deviance = 2 * (scaled_value * log(scaled_value / mean) - scaled_value + mean)
    return struct(
        when(scaled_value > mean, F.abs(deviance) / greatest(dispersion, lit(1.0)))
        .otherwise(0.0)
        .alias("squared"),
        lit(name).alias("signal"),
        col(name).cast("double").alias("observed"),
        (mean * mean * _AMOUNT_UNITS[name] if name in _AMOUNT_UNITS else mean).alias(
            "usual"
        ),
    )


def unusual_usage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `score_days` on the CDR history in `data_dir`."""
    return score_days(read_table(spark, data_dir, "cdr_history"))
