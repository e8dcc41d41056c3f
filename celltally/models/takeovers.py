"""Detect account takeovers per number and day, using only the owner's usage history.

A thief or SIM hijacker calls different contacts, from different towers, and sometimes with a different device. Owners
occasionally do too, and their novelty rate is estimated from the values that appear on only one day of the history
(Good-Turing estimation). A day's score is the log-likelihood ratio of its counts of novel contacts, towers, devices and
sites with and without a takeover. The counts are modelled as geometric, whose long tail allows for an owner's travel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    log,
    log1p,
    posexplode,
    to_date,
    when,
)

from celltally.functions.records import (
    CALL,
    DATA,
    SMS,
    has_device,
    has_time,
    is_billing_type,
    is_non_empty,
    coalesce_zero,
)
from celltally.sources.tables import read_tables

# Mean number of novel values that a takeover adds per day. Many attackers keep using the owner's device.
TAKEOVER_NOVELTY_RATES = {"contacts": 4.0, "towers": 2.0, "devices": 0.5, "sites": 2.0}


def score_takeovers(
    history: DataFrame, recent: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return one row per number and UTC day of `recent`, with its novel value counts, `score` and `suspect` flag.

    A value is novel (`strange`) if it is absent from the number's history. The baseline is smoothed with one extra day
    containing one novel value of each kind, so a new number needs more evidence than an established one.
    """
    baseline_values = _get_distinct_daily_values(history)
    days_per_value = baseline_values.groupBy("fromnumber", "trait", "value").agg(
        count("*").alias("days")
    )
    singleton_counts = days_per_value.groupBy("fromnumber", "trait").agg(
        count_if(col("days") == 1).alias("one_offs")
    )
    baseline_days = baseline_values.groupBy("fromnumber").agg(
        count_distinct("usage_day").alias("baseline_days")
    )
    novelty_counts = (
        _get_distinct_daily_values(recent)
        .join(days_per_value, ["fromnumber", "trait", "value"], "left")
        .groupBy("fromnumber", "usage_day", "trait")
        .agg(count_if(isnull("days")).alias("strange"))
        .join(singleton_counts, ["fromnumber", "trait"], "left")
        .join(baseline_days, "fromnumber", "left")
        .fillna(0, ["one_offs", "baseline_days"])
    )

    def log_likelihood(mean: Column) -> Column:
        return col("strange") * log(mean / (1 + mean)) - log1p(mean)

    def count_novel_values(trait_idx: int) -> Column:
        return coalesce_zero(F.sum(when(col("trait") == trait_idx, col("strange"))))

    baseline_rate = (col("one_offs") + 1) / (col("baseline_days") + 1)
    takeover_rate = get(lit(list(TAKEOVER_NOVELTY_RATES.values())), col("trait"))
    score = F.round(
        F.sum(
            log_likelihood(baseline_rate + takeover_rate)
            - log_likelihood(baseline_rate)
        ),
        4,
    )
    return novelty_counts.groupBy("fromnumber", "usage_day", "baseline_days").agg(
        *(
            count_novel_values(trait_idx).alias(f"strange_{name}")
            for trait_idx, name in enumerate(TAKEOVER_NOVELTY_RATES)
        ),
        score.alias("score"),
        (score >= threshold).alias("suspect"),
    )


def _get_distinct_daily_values(records: DataFrame) -> DataFrame:
    """Return the distinct values per number and day, with `trait` indexed in `TAKEOVER_NOVELTY_RATES` order."""
    values = array(
        when(is_billing_type(CALL, SMS), col("tonumber")),
        col("towerid"),
        when(has_device(), col("imei")),
        when(is_billing_type(DATA), col("uri")),
    )
    return (
        records.filter(is_non_empty("fromnumber") & has_time())
        .select(
            "fromnumber",
            to_date("eventdate").alias("usage_day"),
            posexplode(values).alias("trait", "value"),
        )
        .filter(is_non_empty("value"))
        .distinct()
    )


def takeover_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `score_takeovers` on the recent CDRs in `data_dir`, with the preceding history as the baseline."""
    return score_takeovers(*read_tables(spark, data_dir, "cdr_history", "cdr_recent"))
