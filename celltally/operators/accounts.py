"""Process the account system's change log, whose entries can arrive late, duplicated and out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from celltally.operators.enrich import get_min_value_per_key


def is_delete() -> Column:
    """Return whether a change closes the account. Every other change type is a full-row upsert."""
    return col("changetype") == "delete"


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per number and any `extra_keys`, by effective time and then order of entry."""
    return (
        changes.filter(col("subscribernumber").isNotNull())
        .groupBy("subscribernumber", *extra_keys)
        .agg(max_by(struct("*"), struct("changedat", "changeid")).alias("change"))
        .select("change.*")
    )


def get_closed_numbers(changes: DataFrame) -> DataFrame:
    """Return each `subscribernumber` whose latest change closed the account."""
    return get_latest_changes(changes).filter(is_delete()).select("subscribernumber")


def build_plan_timeline(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row of `account` state per `subscribernumber` and effective time (`since`).

    `since` is null for the initial state from `subscribers`. `account` is null while the number is closed, and
    otherwise a struct with its `dataplan`, which may itself be null.
    """
    initial_states = get_min_value_per_key(
        subscribers, "subscribernumber", "dataplan"
    ).select(
        "subscribernumber",
        lit(None).cast("timestamp").alias("since"),
        struct("dataplan").alias("account"),
    )
    updated_states = get_latest_changes(changes, "changedat").select(
        "subscribernumber",
        col("changedat").alias("since"),
        when(~is_delete(), struct("dataplan")).alias("account"),
    )
    return initial_states.unionByName(updated_states)


def get_current_plans(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `dataplan` of each `subscribernumber` after applying all changes; null for closed accounts."""
    return (
        build_plan_timeline(subscribers, changes)
        .groupBy("subscribernumber")
        .agg(F.max(struct("since", "account.dataplan"))["dataplan"].alias("dataplan"))
    )
