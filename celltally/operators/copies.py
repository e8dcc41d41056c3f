"""Deduplicate rows that were loaded or delivered more than once.

Duplicates are equal in every column, so a distinct over the id and the few columns that a job needs is enough. That
stays a hash aggregation, drops duplicates before the shuffle and partitions evenly regardless of phone number skew.
"""

from pyspark.sql import Column, DataFrame


def deduplicate_records(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `recordid` and `columns`, dropping duplicates. Filter first to keep the shuffle small."""
    return history.select("recordid", *columns).distinct()


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `partitionid`, `sequencenumber` and `columns`, dropping duplicates."""
    return messages.select("partitionid", "sequencenumber", *columns).distinct()
