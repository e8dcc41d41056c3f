"""Size checks and joins for skewed data, where a single key can account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

MIB = 1024 * 1024

# Sizes are Spark's estimates, which for Parquet are compressed bytes. Millions of short rows can compress to a few
# megabytes, so the row count is also checked for all but the smallest tables.
BROADCAST_LIMIT_SETTING = "spark.celltally.broadcastLimitBytes"
BROADCAST_LIMIT = 32 * MIB
BROADCAST_ROWS = 1_000_000
_SKIP_COUNT_MAX_BYTES = 2 * MIB

NUM_SALT_BUCKETS = 32
MAX_PUSHDOWN_KEYS = 1_000

MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 1_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a batch DataFrame. It is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a batch DataFrame is within the byte and row limits for broadcasting."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes > int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT))
    ):
        return False
    return size_bytes <= _SKIP_COUNT_MAX_BYTES or df.count() <= BROADCAST_ROWS


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join batch or streaming `facts` to a static `lookup` table without sending a hot key to a single task.

    The lookup is broadcast if it passes `fits_broadcast`. Otherwise it is shuffled, and adaptive query execution
    (AQE) splits the skewed partitions. When AQE is disabled, as in the micro-batches of stateful streams, the hot
    keys in `facts` are salted and only their lookup rows are replicated.

    A streaming plan can't detect hot keys, so it salts every key. That only suits lookups that don't grow; join a
    growing lookup per micro-batch, after applying `filter_by_keys`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup is driven by its facts and can't be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    key_hash = xxhash64(*(col(key).cast("string") for key in join_keys))
    if (
        not facts.isStreaming
        and facts.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    ):
        # AQE only splits a skewed join if both sides come directly from a shuffle, and a lookup that was just grouped
        # by the join key would skip its shuffle. An extra join key forces one.
        fact_salt = lookup_salt = key_hash
    else:
        num_buckets = lit(NUM_SALT_BUCKETS)
        if not facts.isStreaming:
            hot_key_hashes = [
                value
                for (value,) in find_hot_keys(facts, join_keys)
                .select(key_hash)
                .collect()
            ]
            num_buckets = when(key_hash.isin(hot_key_hashes), num_buckets).otherwise(1)
        # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
        fact_salt = pmod(F.hash(*facts.columns), num_buckets)
        lookup_salt = explode(sequence(lit(0), num_buckets - 1))
    facts, lookup = facts.withColumn("_salt", fact_salt), lookup.withColumn(
        "_salt", lookup_salt
    )
    return facts.join(lookup, ["_salt", *join_keys], how).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table at scan time to the rows that match the single column of `keys_df`.

    A small key set is pushed down as an IN filter, which skips most of a sorted table. A larger set uses a broadcast
    semi join. With too many keys to broadcast, the table is returned unfiltered, since the cost of shuffling it is
    then no longer disproportionate.
    """
    (key_col,) = keys_df.columns
    distinct_keys = keys_df.dropna().distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.filter(col(key_col).isin(key_values))
    return (
        df.join(broadcast(distinct_keys), key_col, "left_semi")
        if distinct_keys.count() <= BROADCAST_ROWS
        else df
    )


def join_group_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's totals to its rows. Unlike a plain lookup, the join is null-safe: null keys match."""
    group_key = struct(*keys)
    group_totals = totals.withColumn("_group", group_key).drop(*keys)
    return join_lookup(df.withColumn("_group", group_key), group_totals, "_group").drop(
        "_group"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than `MIN_HOT_KEY_ROWS` rows and more than 1/`MAX_HOT_KEYS` of all rows.

    The result has fewer than `MAX_HOT_KEYS` keys, regardless of input size.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    threshold = key_counts.agg(F.sum("_rows") / MAX_HOT_KEYS).scalar()
    return key_counts.filter(
        (col("_rows") > MIN_HOT_KEY_ROWS) & (col("_rows") > threshold)
    ).select(*keys)
