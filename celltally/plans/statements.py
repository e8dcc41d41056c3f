"""Monthly statements. Unlike the hourly summary, they bill every record exactly once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, trunc, when

from celltally.functions.records import (
    BILLABLE_TYPES,
    USAGE_MEASURES,
    has_time,
    is_finite,
    is_billing_type,
    is_non_empty,
    sum_or_zero,
    build_usage_aggregates,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.enrich import get_min_value_per_key
from celltally.operators.skew import join_lookup
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.tables import read_tables
from celltally.storage import create_work_folder


def build_monthly_statements(history: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Aggregate usage and charges by number and UTC month, including numbers missing from `subscribers`.

    `unpriced` counts the records whose cost is null or non-finite.
    """
    records = deduplicate_records(
        history.filter(
            has_time() & is_non_empty("fromnumber") & is_billing_type(*BILLABLE_TYPES)
        ),
        "fromnumber",
        trunc("eventdate", "month").alias("month_start"),
        "billingtype",
        "duration",
        "bytes",
        when(is_finite("cost"), col("cost")).alias("cost"),
    )
    totals = records.groupBy("fromnumber", "month_start").agg(
        *build_usage_aggregates(),
        sum_or_zero("cost").alias("charge"),
        count_if(isnull("cost")).alias("unpriced"),
    )
    names = get_min_value_per_key(
        subscribers, "subscribernumber", "subscribername"
    ).toDF("fromnumber", "subscribername")
    return join_lookup(totals, names, "fromnumber").select(
        "fromnumber",
        "month_start",
        "subscribername",
        *USAGE_MEASURES,
        "charge",
        "unpriced",
    )


def write_statements(
    history: DataFrame,
    subscribers: DataFrame,
    table_path: str,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write statements to a table partitioned by month, and return the table.

    Each entry in `months` can be any date in its month. Those partitions are fully overwritten, so `history` must
    contain all their records. Other partitions are unchanged. `months` can be omitted only if the table is empty.
    """
    statements = build_monthly_statements(history, subscribers)
    table = PartitionedTable(
        history.sparkSession, table_path, statements.schema, ["month_start"]
    )
    if months is not None:
        month_starts = [month.replace(day=1) for month in months]
        table.replace(
            statements.filter(col("month_start").isin(month_starts)),
            [[start] for start in month_starts],
        )
    elif table.read().isEmpty():
        table.replace(statements)
    else:
        raise ValueError(
            f"{table_path} already holds statements; name the months to write"
        )
    return table.read()


def subscriber_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statements for the CDR history in `data_dir` to a new table."""
    history, subscribers = read_tables(spark, data_dir, "cdr_history", "subscribers")
    return write_statements(
        history, subscribers, create_work_folder(spark, "statements")
    )
