"""Data offer uptake, and an audit of network charges against offer rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from celltally.functions.rating import uri_cost, volume
from celltally.functions.records import (
    DATA,
    is_finite,
    is_billing_type,
    caller_or_null,
    coalesce_zero,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_tables


def compute_offer_uptake(history: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute site count, user count, volume and revenue for every named offer, including unused ones.

    Revenue uses the lowest finite rate for each offer and site.
    """
    rates = (
        offers.filter(col("offer").isNotNull())
        .groupBy("offer", "uri")
        .agg(F.min(when(is_finite("costpermb"), col("costpermb"))).alias("rate"))
    )
    offer_records = join_lookup(
        history.filter(is_billing_type(DATA) & (col("bytes") > 0)),
        rates,
        "uri",
        "inner",
    )
    usage = (
        deduplicate_records(offer_records, "offer", "fromnumber", "bytes", "rate")
        .groupBy("offer")
        .agg(
            count("*").alias("records"),
            count_distinct(caller_or_null()).alias("users"),
            volume(F.sum("bytes")).alias("mb"),
            F.sum(uri_cost("bytes", "rate")).alias("revenue"),
        )
    )
    site_counts = rates.groupBy("offer").agg(count("uri").alias("sites"))
    return site_counts.join(usage, "offer", "left").select(
        "offer",
        "sites",
        *(
            coalesce_zero(name).alias(name)
            for name in ("records", "users", "mb", "revenue")
        )
    )


def find_mischarged_records(
    history: DataFrame, offers: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return data records whose cost differs by more than `tolerance` from the price under the site's cheapest offer."""
    offer_sort_key = struct("costpermb", isnull("offer").alias("nameless"), "offer")
    cheapest_offers = (
        offers.filter(is_finite("costpermb"))
        .groupBy("uri")
        .agg(F.min(offer_sort_key).alias("best"))
    )
    charged = history.filter(
        is_billing_type(DATA) & (col("bytes") >= 0) & is_finite("cost")
    )
    cost = col("cost")
    expected_cost = uri_cost("bytes", "best.costpermb")
    mischarged = join_lookup(charged, cheapest_offers, "uri", "inner").filter(
        F.abs(cost - expected_cost) > tolerance
    )
    return deduplicate_records(
        mischarged,
        "towerid",
        "fromnumber",
        "uri",
        "best.offer",
        "cost",
        expected_cost.alias("expected_cost"),
        (cost > expected_cost).alias("overcharged"),
    )


def offer_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_offer_uptake` on the tables in `data_dir`."""
    return compute_offer_uptake(*read_tables(spark, data_dir, "cdr_history", "offers"))


def data_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_mischarged_records` on the tables in `data_dir`."""
    return find_mischarged_records(
        *read_tables(spark, data_dir, "cdr_history", "offers")
    )
