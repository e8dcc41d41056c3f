"""Triangle counts and local clustering coefficients for the contact graph. Bulk callers score near zero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    try_divide,
    when,
)

from celltally.functions.records import coalesce_zero
from celltally.graph.edges import symmetrize_edges, build_contact_pairs
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table
from celltally.storage import StagingTables, materialize


def count_triangles(pairs: DataFrame) -> DataFrame:
    """Compute each node's exact degree, triangle count and clustering coefficient.

    Each edge is oriented away from its lower-degree endpoint. This bounds adjacency lists at sqrt(2 * edge count)
    and leaves a gateway's list nearly empty. Each triangle is found once, by intersecting two adjacency lists.
    """
    with StagingTables(pairs.sparkSession) as staging:
        return materialize(
            _compute_triangle_stats(staging.write(pairs.select("src", "dst")), staging)
        )


def _compute_triangle_stats(pairs: DataFrame, staging: StagingTables) -> DataFrame:
    degrees = (
        symmetrize_edges(pairs)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("contacts"))
    )
    with_degrees = join_lookup(
        join_lookup(pairs, degrees.toDF("src", "src_size"), "src"),
        degrees.toDF("dst", "dst_size"),
        "dst",
    )
    is_forward = col("src_size") <= col("dst_size")
    adjacency = staging.write(
        with_degrees.groupBy(
            when(is_forward, col("src")).otherwise(col("dst")).alias("first")
        ).agg(
            collect_list(when(is_forward, col("dst")).otherwise(col("src"))).alias(
                "of_first"
            )
        )
    )
    triangle_counts = (
        join_lookup(
            adjacency.withColumn("second", explode("of_first")),
            adjacency.toDF("second", "of_second"),
            "second",
            "inner",
        )
        .select(
            "first",
            "second",
            explode(array_intersect("of_first", "of_second")).alias("third"),
        )
        .select(explode(array("first", "second", "third")).alias("id"))
        .groupBy("id")
        .agg(count("*").alias("triangles"))
    )
    degree = col("contacts")
    num_triangles = coalesce_zero("triangles")
    return degrees.join(triangle_counts, "id", "left").select(
        col("id").alias("phone_number"),
        degree,
        num_triangles.alias("triangles"),
        try_divide(2 * num_triangles, degree * (degree - 1)).alias("clustering"),
    )


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_triangles` on the undirected contact graph from the CDR history in `data_dir`."""
    return count_triangles(
        build_contact_pairs(read_table(spark, data_dir, "cdr_history"))
    )
