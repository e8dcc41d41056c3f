"""Erase closed accounts from the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, to_date, when

from celltally.functions.records import coalesce_zero
from celltally.operators.accounts import get_closed_numbers
from celltally.operators.skew import join_lookup, join_group_totals
from celltally.schemas import DATE, build_schema
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.tables import TABLE_SCHEMAS, read_tables
from celltally.storage import (
    Storage,
    StagingTables,
    truncate_lineage,
    create_work_folder,
)


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the history table, partitioned by UTC event date."""
    return PartitionedTable(
        spark,
        path,
        build_schema(TABLE_SCHEMAS["cdr_history"], event_day=DATE),
        ["event_day"],
    )


def store_history(history: DataFrame, path: str) -> None:
    """Append records to the history table."""
    history_table(history.sparkSession, path).append(
        history.withColumn("event_day", to_date("eventdate"))
    )


def erase_numbers(phone_numbers: DataFrame, table_path: str) -> DataFrame:
    """Delete records whose caller is in `phone_numbers`, and set `tonumber` to null where it matches one of them.

    `phone_numbers` must be distinct. Only the daily partitions that contain a match are rewritten, so a rerun
    modifies no files. Returns audit counts per day, with the "after" counts read from the rewritten table.
    """
    if not Storage(phone_numbers.sparkSession).exists(table_path):
        raise FileNotFoundError(f"there is no stored history at {table_path}")
    table = history_table(phone_numbers.sparkSession, table_path)
    table.recover()
    with StagingTables(phone_numbers.sparkSession) as staging:
        counts_before = _rewrite_affected_partitions(
            staging.write(phone_numbers), table
        )
    counts_after = (
        table.read()
        .groupBy("event_day")
        .agg(count("*").alias("rows"), count("tonumber").alias("numbers"))
    )
    return join_group_totals(counts_before, counts_after, ["event_day"]).select(
        "event_day",
        "rows_before",
        (col("rows_before") - coalesce_zero("rows")).alias("rows_deleted"),
        coalesce_zero("rows").alias("rows_after"),
        "numbers_blanked",
        coalesce_zero("numbers").alias("numbers_left"),
    )


def _rewrite_affected_partitions(
    phone_numbers: DataFrame, table: PartitionedTable
) -> DataFrame:
    """Rewrite the affected daily partitions and return each day's counts from before the rewrite."""
    erasure_lookup = phone_numbers.withColumn("erased", lit(True))
    flagged = join_lookup(
        table.read(), erasure_lookup.toDF("fromnumber", "delete"), "fromnumber"
    )
    flagged = join_lookup(
        flagged, erasure_lookup.toDF("tonumber", "blank"), "tonumber"
    ).fillna(False, ["delete", "blank"])
    counts_before = truncate_lineage(
        flagged.groupBy("event_day").agg(
            count("*").alias("rows_before"),
            count_if(col("blank") & ~col("delete")).alias("numbers_blanked"),
            bool_or(col("blank") | col("delete")).alias("affected"),
        )
    )
    event_day = col("event_day").cast("string")
    affected_days = [
        day for (day,) in counts_before.filter("affected").select(event_day).collect()
    ]
    if affected_days:
        retained = flagged.filter(
            (
                event_day.isin(affected_days)
                | (event_day.isNull() & lit(None in affected_days))
            )
            & ~col("delete")
        )
        redacted = retained.withColumn("tonumber", when(~col("blank"), col("tonumber")))
        table.rewrite(redacted, [[day] for day in affected_days])
    return counts_before


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in `data_dir` into a new table, then erase the accounts marked closed in the change log."""
    history, changes = read_tables(spark, data_dir, "cdr_history", "subscriber_changes")
    table_path = create_work_folder(spark, "history")
    store_history(history, table_path)
    return erase_numbers(get_closed_numbers(changes), table_path)
