"""CDR history enriched from the lookup tables, with one row per record and matching lookup row."""

from pyspark.sql import DataFrame, SparkSession

from celltally.operators.enrich import (
    LookupTables,
    enrich,
    with_offers,
    with_subscribers,
    with_towers,
    with_websites,
)
from celltally.sources.tables import read_tables


def history_with_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to its serving tower."""
    return with_towers(*read_tables(spark, data_dir, "cdr_history", "towers"))


def history_with_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the caller's subscriber account."""
    return with_subscribers(*read_tables(spark, data_dir, "cdr_history", "subscribers"))


def history_with_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the visited website."""
    return with_websites(*read_tables(spark, data_dir, "cdr_history", "websites"))


def history_with_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the offers for the visited website."""
    return with_offers(*read_tables(spark, data_dir, "cdr_history", "offers"))


def history_with_all_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with tower, subscriber, website and offer details."""
    history, *lookups = read_tables(
        spark, data_dir, "cdr_history", *LookupTables._fields
    )
    return enrich(history, LookupTables(*lookups))
