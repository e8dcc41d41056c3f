"""Learn the call tariff from charged calls, to estimate the revenue of calls with a missing cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    grouping,
    hour,
    least,
    lit,
    log,
    percentile,
    regexp_replace,
    rint,
    when,
)

from celltally.functions.records import (
    CALL,
    is_finite,
    is_billing_type,
    extract_network_prefix,
    is_non_empty,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table
from celltally.storage import materialize

# Priced calls whose id is a multiple of this are held out from training to evaluate the model.
HOLDOUT_MODULUS = 5

# Rate lookup keys, from the most specific to the most general. A call uses the first level with a matching rate.
_TARIFF_LEVELS = (
    ("answered", "destination", "hour"),
    ("answered", "destination"),
    ("answered", "hour"),
    ("answered",),
)
_MIN_EXAMPLES = 3
_RATE_BUCKETS_PER_LOG_UNIT = 1000
_MAX_RATE = 1e12


def _prepare_calls(history: DataFrame) -> DataFrame:
    dialled_number = regexp_replace("tonumber", "^00", "+")
    cost = when(is_finite("cost"), col("cost"))
    return deduplicate_records(
        history.filter(is_billing_type(CALL) & (col("duration") >= 0)),
        (cost.isNotNull() & (col("recordid") % HOLDOUT_MODULUS == 0)).alias("held_out"),
        cost.alias("cost"),
        greatest(ceil(col("duration") / 60), lit(1)).alias("minutes"),
        (col("duration") > 0).alias("answered"),
        coalesce(
            extract_network_prefix(dialled_number),
            when(is_non_empty("tonumber"), "short code"),
        ).alias("destination"),
        hour("eventdate").alias("hour"),
    )


def _quantize_rate(rate: Column) -> Column:
    """Round a rate to steps of 0.1%, to bound the distinct values an exact median holds at any call volume."""
    bucket = rint(log(least(rate, lit(_MAX_RATE))) * _RATE_BUCKETS_PER_LOG_UNIT)
    return when(rate > 0, exp(bucket / _RATE_BUCKETS_PER_LOG_UNIT)).otherwise(0.0)


def _compute_median_rates(calls: DataFrame) -> DataFrame:
    """Compute the median price per started minute at every level of `_TARIFF_LEVELS`.

    The median is robust to mischarged calls.
    """
    columns = _TARIFF_LEVELS[0]
    level = concat_ws(",", *(when(grouping(name) == 0, name) for name in columns))
    return (
        calls.filter(col("cost").isNotNull() & ~col("held_out"))
        .groupBy(*columns, _quantize_rate(col("cost") / col("minutes")).alias("rate"))
        .agg(count("*").alias("examples"))
        .groupingSets(_TARIFF_LEVELS, *columns)
        .agg(
            level.alias("level"),
            percentile("rate", 0.5, col("examples")).alias("rate"),
            F.sum("examples").alias("examples"),
        )
        .filter(
            (col("examples") >= _MIN_EXAMPLES)
            | (col("level") == ",".join(_TARIFF_LEVELS[-1]))
        )
    )


def estimate_costs(history: DataFrame) -> DataFrame:
    """Estimate the cost of each unpriced or held-out call as its started minutes times the learned rate."""
    calls = _prepare_calls(history)
    tariff = materialize(_compute_median_rates(calls))
    rated_calls = calls.filter(col("cost").isNull() | col("held_out")).withColumn(
        "rate", lit(None).cast("double")
    )
    for join_keys in _TARIFF_LEVELS:
        rates = tariff.filter(col("level") == ",".join(join_keys)).select(
            *join_keys, col("rate").alias("offered")
        )
        rated_calls = (
            join_lookup(rated_calls, rates, join_keys)
            .withColumn("rate", coalesce("rate", "offered"))
            .drop("offered")
        )
    estimate = coalesce(col("rate") * col("minutes"), lit(0.0))
    return rated_calls.select(
        "recordid", "held_out", "cost", estimate.alias("estimate")
    )


def call_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_costs` on the CDR history in `data_dir`."""
    return estimate_costs(read_table(spark, data_dir, "cdr_history"))
