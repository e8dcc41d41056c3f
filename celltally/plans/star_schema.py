"""Warehouse star schema: a billing fact table, plus number and site dimensions with stable surrogate keys."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from celltally.functions.records import coalesce_zero
from celltally.functions.times import parse_instant
from celltally.operators.enrich import get_min_value_per_key
from celltally.operators.skew import join_lookup
from celltally.schemas import (
    HOUR_PARTITION_SCHEMA,
    HOURLY_SUMMARY_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_schema,
    create_empty_df,
)
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.hourly import get_hour_versions, hour_partition, hourly_table
from celltally.sinks.partitioned import PartitionedTable
from celltally.storage import Storage


class Dimension(NamedTuple):
    """Definition of a dimension table.

    `keys` maps each summary column to the foreign key that replaces it in the fact table. `listed_key` and
    `listed_name` are the natural key and name columns of the lookup table that supplies member names.
    """

    name: str
    keys: dict[str, str]
    listed_key: str
    listed_name: str


NUMBER_DIMENSION = Dimension(
    "number",
    {"SubscriberNumber": "subscriber_key", "CalledNumber": "called_key"},
    "subscribernumber",
    "subscribername",
)
SITE_DIMENSION = Dimension("site", {"URI": "site_key"}, "uri", "sitename")

_FOREIGN_KEYS = NUMBER_DIMENSION.keys | SITE_DIMENSION.keys
DIMENSION_SCHEMA = build_schema(
    member=TEXT, member_key=LONG, first_load=INT, member_name=TEXT
)
FACT_SCHEMA = build_schema(
    StructType([f for f in HOURLY_SUMMARY_SCHEMA if f.name not in _FOREIGN_KEYS]),
    **dict.fromkeys(_FOREIGN_KEYS.values(), LONG),
)

# Surrogate keys are assigned in interleaved sequences, one per hash bucket, to avoid a global sort in a single task.
_SURROGATE_KEY_BUCKETS = 1024


@dataclass(frozen=True)
class StarSchema:
    """The `facts`, `number` and `site` tables stored under `path`."""

    spark: SparkSession
    path: str

    def load(
        self,
        hourly_path: str,
        subscribers: DataFrame,
        websites: DataFrame,
        before: datetime | str | None = None,
    ) -> list[datetime]:
        """Load new or rebilled hours from an hourly table, optionally only those earlier than `before`.

        New dimension members are inserted first, in a single batch. The fact partitions are then overwritten and
        validated, and progress is saved last. An interrupted load is therefore safe to rerun: it reuses the members
        it already inserted and their keys. Returns the loaded hours.
        """
        progress = self._facts.recover() or {"loads": 0, "hours": {}}
        pending_versions = {
            hour: version
            for hour, version in get_hour_versions(self.spark, hourly_path).items()
            if (before is None or hour < parse_instant(before))
            and progress["hours"].get(hour.isoformat()) != version
        }
        load_id = progress["loads"] + 1
        partitions = list(map(hour_partition, pending_versions))
        if partitions:
            facts = summary = hourly_table(self.spark, hourly_path).read(partitions)
            for dimension, lookup in (
                (NUMBER_DIMENSION, subscribers),
                (SITE_DIMENSION, websites),
            ):
                self._add_members(dimension, summary, lookup, load_id)
                key_mapping = self.members(dimension).select("member", "member_key")
                for natural_key, foreign_key in dimension.keys.items():
                    facts = join_lookup(
                        facts, key_mapping.toDF(natural_key, foreign_key), natural_key
                    )
            self._facts.replace(facts, partitions)
            self.check(self._facts.read(partitions))
        loaded_versions = {
            hour.isoformat(): version for hour, version in pending_versions.items()
        }
        self._facts.save_progress(
            {"loads": load_id, "hours": progress["hours"] | loaded_versions}
        )
        return sorted(pending_versions)

    def facts(self) -> DataFrame:
        """Return one fact per summary row, with surrogate keys replacing numbers and sites. Nulls are preserved."""
        return self._facts.read()

    def members(self, dimension: Dimension) -> DataFrame:
        """Return each `member` with its surrogate key, first load ID and minimum lookup name as of that load."""
        log = self._log(dimension)
        return (
            log.read()
            if self._additions(dimension)
            else create_empty_df(self.spark, DIMENSION_SCHEMA)
        )

    def check(self, facts: DataFrame) -> None:
        """Validate referential integrity: raise unless every non-null foreign key matches exactly one member."""
        for dimension in (NUMBER_DIMENSION, SITE_DIMENSION):
            foreign_keys = (
                facts.select(
                    explode(array(*dimension.keys.values())).alias("member_key")
                )
                .dropna()
                .distinct()
            )
            unique_keys = (
                self.members(dimension)
                .groupBy("member_key")
                .count()
                .filter("count = 1")
            )
            if invalid_row := foreign_keys.join(
                unique_keys, "member_key", "left_anti"
            ).first():
                raise ValueError(
                    f"the {dimension.name} key {invalid_row.member_key} doesn't find exactly one member"
                )

    def member_usage(self) -> DataFrame:
        """Count the facts referencing each member as subscriber or site (`facts`) and as callee (`called_facts`)."""

        def count_facts_per_member(dimension: Dimension) -> DataFrame:
            references = self.facts().select(
                posexplode(array(*dimension.keys.values())).alias("role", "member_key")
            )
            counts = references.groupBy("member_key").agg(
                *(count_if(col("role") == role) for role in (0, 1))
            )
            return (
                self.members(dimension)
                .join(
                    counts.toDF("member_key", "facts", "called_facts"),
                    "member_key",
                    "left",
                )
                .withColumns(
                    {name: coalesce_zero(name) for name in ("facts", "called_facts")}
                )
                .select(
                    lit(dimension.name).alias("dimension"),
                    *DIMENSION_SCHEMA.names,
                    "facts",
                    "called_facts",
                )
            )

        return reduce(
            DataFrame.union,
            map(count_facts_per_member, (NUMBER_DIMENSION, SITE_DIMENSION)),
        )

    @property
    def _facts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/facts", FACT_SCHEMA, HOUR_PARTITION_SCHEMA.names
        )

    def _log(self, dimension: Dimension) -> MicroBatchLog:
        return MicroBatchLog(self.spark, f"{self.path}/{dimension.name}")

    def _additions(self, dimension: Dimension) -> int:
        return len(Storage(self.spark).glob(f"{self._log(dimension).path}/delivery=*"))

    def _add_members(
        self, dimension: Dimension, summary: DataFrame, lookup: DataFrame, load_id: int
    ) -> None:
        existing_members = self.members(dimension)
        max_key = existing_members.agg(F.max("member_key")).first()[0] or 0
        natural_keys = (
            summary.select(explode(array(*dimension.keys)).alias("member"))
            .dropna()
            .distinct()
        )
        bucket = pmod(xxhash64("member"), lit(_SURROGATE_KEY_BUCKETS))
        rank = (
            row_number().over(Window.partitionBy(bucket).orderBy("member")).cast("long")
        )
        new_members = natural_keys.join(
            existing_members, "member", "left_anti"
        ).withColumns(
            {
                "member_key": max_key
                + (rank - 1) * _SURROGATE_KEY_BUCKETS
                + bucket
                + 1,
                "first_load": lit(load_id),
            }
        )
        names = get_min_value_per_key(
            lookup, dimension.listed_key, dimension.listed_name
        ).toDF("member", "member_name")
        self._log(dimension).append(
            join_lookup(new_members, names, "member").select(*DIMENSION_SCHEMA.names),
            self._additions(dimension),
        )
