"""Train a fraud model on subscriber behaviour, using investigators' verdicts as labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    count_if,
    floor,
    hour,
    log,
    log1p,
    substring,
    when,
)

from celltally.functions.records import (
    CALL,
    SMS,
    call_seconds,
    has_device,
    is_billing_type,
    extract_network_prefix,
    is_non_empty,
    sum_or_zero,
)
from celltally.functions.times import to_local_time
from celltally.models.risk import RiskModel
from celltally.operators.copies import deduplicate_records
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_tables
from celltally.storage import truncate_lineage

BEHAVIOUR_FIELDS = (
    "fromnumber",
    "tonumber",
    "billingtype",
    "duration",
    "imei",
    "eventdate",
)

# Numbers that end in these digits are held out from training to evaluate the model.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def aggregate_behaviour(records: DataFrame) -> DataFrame:
    """Aggregate counters per number, for batches and streams. The counters are fixed-size and order-independent."""
    contact = when(
        is_billing_type(CALL, SMS) & is_non_empty("tonumber"), col("tonumber")
    )
    return (
        records.filter(is_non_empty("fromnumber"))
        .groupBy("fromnumber")
        .agg(
            count("*").alias("records"),
            count_if(is_billing_type(CALL)).alias("calls"),
            count_if(is_billing_type(SMS)).alias("texts"),
            count(call_seconds()).alias("answered"),
            sum_or_zero(floor(1000 * log(call_seconds() / 60))).alias(
                "milli_log_minutes"
            ),
            count(contact).alias("addressed"),
            count_if(
                extract_network_prefix(contact) != extract_network_prefix("fromnumber")
            ).alias("off_network"),
            count_if(hour(to_local_time("eventdate")) < 6).alias("at_night"),
            approx_count_distinct(contact, 0.1).alias("contacts"),
            approx_count_distinct(when(has_device(), col("imei")), 0.2).alias(
                "devices"
            ),
        )
    )


def build_ratio_features() -> dict[str, Column]:
    """Build ratio and average features, which are comparable between an hour of the feed and weeks of history."""

    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        return (col(numerator) + 1) / (col(denominator) + 4)

    return {
        "call_share": smoothed_ratio("calls", "records"),
        "text_share": smoothed_ratio("texts", "records"),
        "off_network_share": smoothed_ratio("off_network", "addressed"),
        "new_contact_share": smoothed_ratio("contacts", "addressed"),
        "call_length": col("milli_log_minutes") / 1000 / (col("answered") + 2),
    }


def build_history_features() -> dict[str, Column]:
    """Build the ratio features plus the features that require full weeks of history."""
    return {
        **build_ratio_features(),
        "night_share": col("at_night") / (col("records") + 4),
        **{f"log_{name}": log1p(name) for name in ("records", "contacts", "devices")},
    }


def build_labelled_behaviour(history: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each number's counters with its `verdict` label and `held_out` flag.

    `verdict` is true if any of the number's cases is marked as fraud, and null if it has no cases.
    """
    verdicts = cases.groupBy(col("subscribernumber").alias("fromnumber")).agg(
        bool_or("fraud").alias("verdict")
    )
    behaviour = join_lookup(
        aggregate_behaviour(deduplicate_records(history, *BEHAVIOUR_FIELDS)),
        verdicts,
        "fromnumber",
    )
    return truncate_lineage(
        behaviour.withColumn(
            "held_out", substring("fromnumber", -1, 1).isin(*HOLDOUT_SUFFIXES)
        )
    )


def train_fraud_model(behaviour: DataFrame, features: dict[str, Column]) -> RiskModel:
    """Fit a model to the rows from `build_labelled_behaviour` that have a verdict and aren't held out."""
    return RiskModel.fit(
        behaviour.filter(col("verdict").isNotNull() & ~col("held_out")),
        features,
        "verdict",
    )


def score_fraud(history: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the fraud risk and verdict for every active number."""
    behaviour = build_labelled_behaviour(history, cases)
    features = build_history_features()
    risk = train_fraud_model(behaviour, features).risk(features)
    return behaviour.select(
        "fromnumber", "records", "verdict", "held_out", risk.alias("risk")
    )


def fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `score_fraud` on the CDR history and fraud cases in `data_dir`."""
    return score_fraud(*read_tables(spark, data_dir, "cdr_history", "fraud_cases"))
