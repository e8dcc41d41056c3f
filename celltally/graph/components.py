"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from celltally.operators.skew import join_lookup
from celltally.storage import StagingTables


def find_connected_components(edges: DataFrame, staging: StagingTables) -> DataFrame:
    """Reduce (`high`, `low`) edges to one edge from each node to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond").
    Each iteration roughly halves every path and never adds edges, so long chains converge quickly. The result is
    a table owned by `staging`.
    """

    def with_min_neighbour(pairs: DataFrame, join_key: str) -> DataFrame:
        return join_lookup(
            pairs,
            pairs.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"),
            join_key,
        )

    edges = staging.write(edges.distinct())
    while not _is_star_forest(edges):
        large_star = with_min_neighbour(edges, "low").select(
            "high", coalesce("lowest", "low").alias("low")
        )
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        small_star = (
            with_min_neighbour(large_star, "high")
            .select(new_high, "lowest")
            .toDF("high", "low")
        )
        edges = staging.replace(edges, small_star.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a lower node has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_unconverged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
