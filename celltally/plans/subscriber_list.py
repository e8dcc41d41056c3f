"""Maintain the subscriber table from a change log whose events arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from celltally.operators.accounts import get_latest_changes, is_delete
from celltally.operators.layout import conform_to_schema
from celltally.schemas import SUBSCRIBER_CHANGES_SCHEMA, SUBSCRIBERS_SCHEMA
from celltally.sinks.keyed import KeyedTable


class SubscriberTable:
    """A persistent table that stores the latest change for each subscriber number.

    Deletes are retained as tombstones, so an older change that arrives late can't restore a deleted number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["subscribernumber"])

    def start_from(self, subscribers: DataFrame) -> None:
        """Initialize a new table from the manually maintained subscriber list.

        Rows are deduplicated by number, keeping the first when ordered by plan and then name, nulls last.
        """
        if self._table.version() is not None:
            return
        nulls_last_key = struct(
            isnull("dataplan"), "dataplan", isnull("subscribername"), "subscribername"
        )
        accounts = (
            subscribers.filter(col("subscribernumber").isNotNull())
            .groupBy("subscribernumber")
            .agg(F.min(nulls_last_key).alias("row"))
            .select("subscribernumber", "row.subscribername", "row.dataplan")
        )
        self._table.replace(
            conform_to_schema(
                accounts, SUBSCRIBER_CHANGES_SCHEMA, {"changetype": lit("listed")}
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert each number's latest change in the batch, if it is newer than the stored row or none exists."""
        change_version = struct("changedat", "changeid")
        stored_versions = self._table.read().select(
            "subscribernumber", change_version.alias("held")
        )
        incoming = get_latest_changes(changes).join(
            stored_versions, "subscribernumber", "left"
        )
        newer_changes = incoming.filter(
            col("held").isNull() | (change_version > col("held"))
        )
        self._table.upsert(newer_changes.select(*SUBSCRIBER_CHANGES_SCHEMA.names))

    def read(self) -> DataFrame:
        """Return the active accounts, each with the timestamp of its latest change, if any."""
        return (
            self._table.read()
            .filter(~is_delete())
            .select(*SUBSCRIBERS_SCHEMA.names, "changedat")
        )
