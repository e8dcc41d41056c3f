"""Enrich records with columns from the lookup tables.

The lookup tables are maintained manually and contain duplicate keys. The `with_` functions are left joins: they
return one row per record and matching lookup row, and keep unmatched records. The other functions deduplicate to
one value per key, for reports that must count every record once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from celltally.operators.skew import join_lookup


class LookupTables(NamedTuple):
    """The lookup tables used to enrich records."""

    towers: DataFrame
    subscribers: DataFrame
    websites: DataFrame
    offers: DataFrame


def with_towers(records: DataFrame, towers: DataFrame) -> DataFrame:
    """Add the serving tower's name, address and position."""
    return join_lookup(records, towers, "towerId")


def with_subscribers(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Add the caller's account details. `subscribernumber` is null for unmatched callers."""
    accounts = subscribers.withColumn("fromNumber", col("subscribernumber"))
    return join_lookup(records, accounts, "fromNumber").select(
        *records.columns, *subscribers.columns
    )


def with_websites(records: DataFrame, websites: DataFrame) -> DataFrame:
    """Add the website's name and category, joining on an exact `uri` match."""
    return join_lookup(records, websites, "uri")


def with_offers(records: DataFrame, offers: DataFrame) -> DataFrame:
    """Add each offer's name and rate, joining on an exact `uri` match."""
    return join_lookup(records, offers, "uri")


def enrich(records: DataFrame, lookups: LookupTables) -> DataFrame:
    """Add tower, subscriber, website and offer details, in that order."""
    enriched = with_subscribers(
        with_towers(records, lookups.towers), lookups.subscribers
    )
    return with_offers(with_websites(enriched, lookups.websites), lookups.offers)


def get_min_value_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return one row per non-null key with its minimum value, or null if all its values are null."""
    return (
        df.filter(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(value_col).alias(value_col))
    )


def get_tower_cities(towers: DataFrame) -> DataFrame:
    """Return one `city` per `towerid`."""
    return get_min_value_per_key(towers, "towerid", "city")


def get_tower_positions(towers: DataFrame) -> DataFrame:
    """Return one `position` (latitude, longitude) per `towerid`, choosing the smallest valid coordinate pair."""
    valid_towers = towers.filter(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    return get_min_value_per_key(
        valid_towers.withColumn("position", struct("latitude", "longitude")),
        "towerid",
        "position",
    )


def repeated_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the duplicated subscriber numbers (`fromnumber`) and their row counts (`listings`).

    Billing counts a record once per matching subscriber row and needs nothing else from the subscriber table. This
    subset usually stays small enough to broadcast even when the full table is far too large.
    """
    return (
        subscribers.filter(col("subscribernumber").isNotNull())
        .groupBy(col("subscribernumber").alias("fromnumber"))
        .agg(count("*").alias("listings"))
        .filter(col("listings") > 1)
    )


def with_listing_count(totals: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add `listings`, the billing multiplier: the caller's row count in the subscriber table, defaulting to 1."""
    return join_lookup(totals, repeated, "fromnumber").withColumn(
        "listings", coalesce("listings", lit(1))
    )
