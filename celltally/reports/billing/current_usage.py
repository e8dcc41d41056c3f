"""Usage to date per subscriber, combining the archive with newer messages from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from celltally.functions.records import BILLABLE_TYPES, sum_or_zero
from celltally.operators.decode import decode_records, filter_by_billing_type
from celltally.operators.skew import join_lookup
from celltally.sources.archive import load_stored_archive
from celltally.sources.tables import read_table
from celltally.storage import materialize

_FIELDS = ("fromnumber", "billingtype", "duration", "bytes", "eventdate")


def aggregate_usage_to_date(archived: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate archived and live usage by number and billing type.

    Feed messages at or below their partition's high-water mark (highest archived sequence number) are excluded.
    """
    high_water_marks = materialize(
        archived.groupBy("partitionid").agg(
            F.max("sequencenumber").alias("archived_up_to")
        )
    )
    unarchived = join_lookup(feed, high_water_marks, "partitionid").filter(
        "archived_up_to IS NULL OR sequencenumber > archived_up_to"
    )

    def get_distinct_billable_records(
        messages: DataFrame, sequence_scope_column: str, is_live: bool
    ) -> DataFrame:
        records = decode_records(
            messages, _FIELDS, keep=[sequence_scope_column, "sequencenumber"]
        )
        return (
            filter_by_billing_type(records, *BILLABLE_TYPES)
            .distinct()
            .select(*_FIELDS, lit(is_live).alias("live"))
        )

    return (
        get_distinct_billable_records(archived, "filepath", is_live=False)
        .unionByName(
            get_distinct_billable_records(unarchived, "partitionid", is_live=True)
        )
        .groupBy("fromnumber", "billingtype")
        .agg(
            count_if(~col("live")).alias("archived_records"),
            count_if("live").alias("live_records"),
            sum_or_zero("duration").alias("total_duration"),
            sum_or_zero("bytes").alias("total_bytes"),
            F.max("eventdate").alias("last_event"),
        )
    )


def current_usage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `aggregate_usage_to_date` on the archive and feed in `data_dir`."""
    return aggregate_usage_to_date(
        load_stored_archive(spark, data_dir).read(),
        read_table(spark, data_dir, "cdr_feed"),
    )
