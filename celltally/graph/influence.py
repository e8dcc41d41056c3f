"""Rank phone numbers by their influence in the call and SMS graph."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from celltally.functions.records import sum_or_zero
from celltally.graph.edges import build_directed_edges, routing
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table
from celltally.storage import StagingTables, truncate_lineage, materialize


def compute_page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each node's PageRank, in-degree and out-degree. Dangling nodes distribute their score to all nodes."""
    with StagingTables(edges.sparkSession) as staging:
        return materialize(
            _compute_ranks(staging.write(edges), damping, iterations, staging)
        )


def _compute_ranks(
    edges: DataFrame, damping: float, iterations: int, staging: StagingTables
) -> DataFrame:
    # Integer IDs sort and hash several times faster than phone numbers, which share a common prefix.
    nodes = staging.write(
        edges.select(posexplode(array("src", "dst")).alias("end", "phone_number"))
        .groupBy("phone_number")
        .agg(
            count_if(col("end") == 1).alias("in_contacts"),
            count_if(col("end") == 0).alias("out_contacts"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    ids = nodes.select("phone_number", "id")
    edges_with_ids = join_lookup(
        join_lookup(edges, ids.toDF("src", "src_id"), "src"),
        ids.toDF("dst", "dst_id"),
        "dst",
    )
    indexed_edges = truncate_lineage(
        edges_with_ids.select("src_id", "dst_id").toDF("src", "dst")
    )
    scores = _run_power_iteration(
        indexed_edges, nodes.select("id", "out_contacts"), damping, iterations
    ).select("id", "score")
    return nodes.join(scores, "id").select(
        "phone_number", "score", "in_contacts", "out_contacts"
    )


def _run_power_iteration(
    edges: DataFrame, nodes: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run each PageRank iteration as a single job that also sums the scores of dangling nodes (no out-edges)."""
    is_dangling = col("out_contacts") == 0
    num_nodes, num_dangling = nodes.agg(count("*"), count_if(is_dangling)).first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))
    ranks = nodes.withColumn("score", lit(1 / num_nodes))
    dangling_mass = num_dangling / num_nodes
    contribution = (col("score") / col("out_contacts")).alias("share")
    contribution_sum = sum_or_zero("share")
    dangling_sum = sum_or_zero(when(is_dangling, col("score"))).alias("stranded")
    with routing(edges) as send_messages:
        for _ in range(iterations):
            base_score, observation = (
                1 - damping + damping * dangling_mass
            ) / num_nodes, Observation()
            ranks = truncate_lineage(
                send_messages(ranks.filter(~is_dangling).select("id", contribution))
                .unionByName(ranks.drop("score"), allowMissingColumns=True)
                .groupBy("id")
                .agg(
                    F.max("out_contacts").alias("out_contacts"),
                    (base_score + damping * contribution_sum).alias("score"),
                )
                .observe(observation, dangling_sum)
            )
            dangling_mass = observation.get["stranded"]
    return ranks


def contact_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_page_rank` on the call and SMS history in `data_dir`."""
    return compute_page_rank(
        build_directed_edges(read_table(spark, data_dir, "cdr_history"))
    )
