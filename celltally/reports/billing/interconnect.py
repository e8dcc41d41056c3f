"""Traffic by destination network, for settlement with other operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, lit, to_date

from celltally.functions.records import (
    CALL,
    SMS,
    call_seconds,
    has_time,
    is_billing_type,
    extract_network_prefix,
    is_non_empty,
    sum_or_zero,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_tables


def aggregate_traffic_by_network(
    history: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Aggregate daily calls, minutes (rounded up per call) and SMS by destination network.

    The network is 'own' for numbers in `subscribers`, otherwise the network prefix, falling back to 'other'.
    """
    records = deduplicate_records(
        history.filter(has_time() & is_billing_type(CALL, SMS)),
        to_date("eventdate").alias("event_day"),
        "tonumber",
        "billingtype",
        "duration",
    )
    measures = {
        "calls": count_if(is_billing_type(CALL)),
        "answered": count(call_seconds()),
        "started_minutes": sum_or_zero(ceil(call_seconds() / 60)),
        "texts": count_if(is_billing_type(SMS)),
    }
    destination_totals = records.groupBy("event_day", "tonumber").agg(
        *(c.alias(name) for name, c in measures.items())
    )
    on_net_numbers = subscribers.select(
        col("subscribernumber").alias("tonumber"), lit("own").alias("own")
    ).distinct()
    return (
        join_lookup(destination_totals, on_net_numbers, "tonumber")
        .groupBy(
            "event_day",
            coalesce("own", extract_network_prefix("tonumber"), lit("other")).alias(
                "network"
            ),
        )
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            count_if(is_non_empty("tonumber")).alias("destinations")
        )
    )


def interconnect_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `aggregate_traffic_by_network` on the tables in `data_dir`."""
    return aggregate_traffic_by_network(
        *read_tables(spark, data_dir, "cdr_history", "subscribers")
    )
