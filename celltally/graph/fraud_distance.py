"""Compute each number's hop distance from confirmed fraud in the mutual contact graph."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from celltally.functions.records import is_non_empty
from celltally.graph.edges import build_mutual_edges
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_tables
from celltally.storage import StagingTables, materialize, create_work_folder

# Most of a contact graph is visited within this many hops, leaving only sparse chains.
_SINGLE_HOP_ITERATIONS = 3
_MIN_PATH_BUDGET = 1_000_000


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `hops` and the nearest `source` (the smallest on ties) for every `id` reachable over symmetric edges.

    Runs a multi-source breadth-first search until no new nodes are found, pruning paths into visited nodes after each
    iteration. Whenever a self-join of the remaining paths fits a budget based on the graph's size, the stride
    doubles, so the number of iterations for a chain is logarithmic in its length.
    """
    spark = edges.sparkSession
    distances_dir = create_work_folder(spark, "distances")
    seeds = sources.toDF("id").distinct()
    newly_visited = materialize(
        seeds.select("id", lit(0).alias("hops"), col("id").alias("source")),
        distances_dir,
    )
    with StagingTables(spark) as staging:
        paths = staging.write(
            _prune_visited_paths(edges.withColumn("length", lit(1)), newly_visited, 0)
        )
        path_budget, depth, stride = max(paths.count(), _MIN_PATH_BUDGET), 0, 1
        for iteration in count():
            frontier = newly_visited.filter(col("hops") == depth).withColumnRenamed(
                "id", "src"
            )
            if frontier.isEmpty():
                break
            while iteration >= _SINGLE_HOP_ITERATIONS and _can_double_paths(
                paths, stride, path_budget
            ):
                paths, stride = (
                    staging.replace(paths, _double_paths(paths, stride)),
                    2 * stride,
                )
            nearest = F.min(
                struct((col("hops") + col("length")).alias("hops"), "source")
            ).alias("nearest")
            discovered = (
                join_lookup(paths, frontier, "src", "inner")
                .groupBy(col("dst").alias("id"))
                .agg(nearest)
            )
            newly_visited, depth = (
                materialize(discovered.select("id", "nearest.*"), distances_dir),
                depth + stride,
            )
            paths = staging.replace(
                paths,
                _prune_visited_paths(
                    join_lookup(paths, frontier, "src", "left_anti"),
                    newly_visited,
                    depth,
                ),
            )
    return spark.read.schema(newly_visited.schema).parquet(f"{distances_dir}/*")


def _prune_visited_paths(paths: DataFrame, visited: DataFrame, depth: int) -> DataFrame:
    """Drop paths that end at a visited node and, after the single-hop phase, those that start behind the frontier."""
    remaining_paths = join_lookup(
        paths, visited.select(col("id").alias("dst")), "dst", "left_anti"
    )
    if depth <= _SINGLE_HOP_ITERATIONS:
        return remaining_paths
    return join_lookup(
        remaining_paths,
        visited.filter(col("hops") < depth).select(col("id").alias("src")),
        "src",
        "left_anti",
    )


def _can_double_paths(paths: DataFrame, stride: int, path_budget: int) -> bool:
    """Check whether the self-join in `_double_paths` would produce between 1 and `path_budget` rows."""
    endpoints = array(when(col("length") == stride, col("dst")), "src")
    by_node = paths.select(posexplode(endpoints).alias("leaves", "id")).groupBy("id")
    join_sizes = by_node.agg(
        (F.sum("leaves") * F.sum(1 - col("leaves"))).alias("joins")
    )
    return 0 < (join_sizes.agg(F.sum("joins")).first()[0] or 0) <= path_budget


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest paths of up to `stride` hops to those of up to `2 * stride` hops."""
    longest_paths = paths.filter(col("length") == stride).select(
        "src", col("dst").alias("via")
    )
    joined = join_lookup(
        longest_paths, paths.withColumnRenamed("src", "via"), "via", "inner"
    ).filter("src != dst")
    extended_paths = joined.select(
        "src", "dst", (col("length") + stride).alias("length")
    )
    return (
        paths.unionByName(extended_paths)
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def fraud_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each reachable number in `data_dir` to the nearest number with confirmed fraud."""
    history, cases = read_tables(spark, data_dir, "cdr_history", "fraud_cases")
    fraud_numbers = cases.filter(
        col("fraud") & is_non_empty("subscribernumber")
    ).select("subscribernumber")
    return find_nearest_sources(build_mutual_edges(history), fraud_numbers).toDF(
        "phone_number", "hops", "nearest_fraud"
    )
