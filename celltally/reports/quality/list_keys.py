"""Checks for lookup table keys that cause join fan-out or unmatched records."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from celltally.functions.records import sum_or_zero
from celltally.operators.copies import deduplicate_records
from celltally.operators.enrich import LookupTables
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_tables

LOOKUP_KEYS = {
    "towers": "towerid",
    "subscribers": "subscribernumber",
    "websites": "uri",
    "offers": "uri",
}

# The record column expected to match each lookup table. Offers are excluded: most sites legitimately have none.
_RECORD_JOIN_KEYS = {
    "towers": "towerid",
    "subscribers": "fromnumber",
    "websites": "uri",
}


def audit_keys(lookups: LookupTables) -> DataFrame:
    """Count null, duplicate, conflicting (same key, different rows) and space-padded keys in each lookup table."""

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        key = col(LOOKUP_KEYS[name])
        row_count = col("rows")
        return (
            table.groupBy(*table.columns)
            .agg(count("*").alias("rows"))
            .groupBy(key)
            .agg(F.sum(row_count).alias("rows"), count("*").alias("variants"))
            .agg(
                lit(name).alias("list_name"),
                sum_or_zero(row_count).alias("row_count"),
                sum_or_zero(when(key.isNull(), row_count)).alias("null_keys"),
                count(key).alias("distinct_keys"),
                count_if(key.isNotNull() & (row_count > 1)).alias("repeated_keys"),
                count_if(key.isNotNull() & (col("variants") > 1)).alias(
                    "conflicting_keys"
                ),
                count_if(key.startswith(" ") | key.endswith(" ")).alias("padded_keys"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (audit_table(name, table) for name, table in lookups._asdict().items()),
    )


def find_unmatched_keys(history: DataFrame, lookups: LookupTables) -> DataFrame:
    """Return the tower IDs, phone numbers and URIs that appear in records but not in the lookup tables.

    `near_match` flags keys that differ from a lookup key only in case or surrounding spaces.
    """

    def build_key_columns(name: str, column: str) -> list[Column]:
        return [lit(name).alias("list_name"), col(column).alias("key")]

    record_keys = (
        deduplicate_records(history, "eventdate", *_RECORD_JOIN_KEYS.values())
        .select(
            "eventdate",
            inline(
                array(
                    *(
                        struct(*build_key_columns(*pair))
                        for pair in _RECORD_JOIN_KEYS.items()
                    )
                )
            ),
        )
        .filter(col("key").isNotNull())
        .groupBy("list_name", "key")
        .agg(
            count("*").alias("records"),
            F.min("eventdate").alias("first_seen"),
            F.max("eventdate").alias("last_seen"),
        )
    )
    known_keys = reduce(
        DataFrame.unionByName,
        (
            getattr(lookups, name).select(*build_key_columns(name, LOOKUP_KEYS[name]))
            for name in _RECORD_JOIN_KEYS
        ),
    )
    normalized_key = lower(trim("key")).alias("folded")
    unmatched = join_lookup(
        record_keys, known_keys, ["list_name", "key"], "left_anti"
    ).select("*", normalized_key)
    normalized_lookup = known_keys.select(
        "list_name", normalized_key, lit(True).alias("similar")
    ).distinct()
    return join_lookup(unmatched, normalized_lookup, ["list_name", "folded"]).select(
        "list_name",
        col("key").alias("missing_key"),
        "records",
        "first_seen",
        "last_seen",
        col("similar").isNotNull().alias("near_match"),
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_unmatched_keys` on the data in `data_dir`."""
    history, *lookups = read_tables(
        spark, data_dir, "cdr_history", *LookupTables._fields
    )
    return find_unmatched_keys(history, LookupTables(*lookups))
