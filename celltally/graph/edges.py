"""Edge table builders and skew-aware message passing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from celltally.functions.records import CALL, SMS, has_two_parties, is_billing_type
from celltally.operators.skew import find_hot_keys
from celltally.storage import cached

_MIN_EDGES_PER_TASK = 25_000


def _extract_edges(history: DataFrame) -> DataFrame:
    return (
        history.filter(is_billing_type(CALL, SMS) & has_two_parties())
        .select("fromnumber", "tonumber")
        .toDF("src", "dst")
    )


def build_directed_edges(history: DataFrame) -> DataFrame:
    """Return the distinct (`src`, `dst`) pairs where `src` called or texted `dst`."""
    return _extract_edges(history).distinct()


def build_contact_pairs(history: DataFrame) -> DataFrame:
    """Return one undirected edge per contact pair, with `src` < `dst` and a `mutual` flag for two-way contact."""
    is_ascending = col("src") < col("dst")
    return (
        _extract_edges(history)
        .groupBy(least("src", "dst"), greatest("src", "dst"))
        .agg(bool_or(is_ascending) & bool_or(~is_ascending))
        .toDF("src", "dst", "mutual")
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two edges, one in each direction."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return pairs.select(inline(array(struct("src", "dst"), reversed_edge)))


def build_mutual_edges(history: DataFrame) -> DataFrame:
    """Return edges in both directions for every reciprocated contact."""
    return symmetrize_edges(build_contact_pairs(history).filter("mutual"))


@contextmanager
def routing(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends each node's row (keyed by `id`) along its out-edges, with `dst` as the new `id`.

    `edges` should be checkpointed. They are shuffled once and cached, so each call shuffles only the node rows.
    To avoid skew, a hot key's edges are salted across all partitions and its row is replicated for each salt.
    """
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, 2 + edges.count() // _MIN_EDGES_PER_TASK)
    hot_keys = [key for (key,) in find_hot_keys(edges, ["src"]).collect()]
    num_salts = when(col("src").isin(hot_keys), num_partitions).otherwise(1)
    salted_edges = edges.withColumn(
        "shard", pmod(F.hash("dst"), num_salts)
    ).repartition(num_partitions, "src", "shard")
    all_salts = explode(sequence(lit(0), num_salts - 1))

    with cached(salted_edges.sortWithinPartitions("src", "shard")) as cached_edges:

        def send_messages(nodes: DataFrame) -> DataFrame:
            replicated = nodes.withColumnRenamed("id", "src").withColumn(
                "shard", all_salts
            )
            messages = cached_edges.join(replicated.hint("merge"), ["src", "shard"])
            return messages.drop("src", "shard").withColumnRenamed("dst", "id")

        yield send_messages
