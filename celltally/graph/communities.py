"""Detect communities of subscribers, such as families and teams, that mostly contact each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, max_by, struct, xxhash64

from celltally.graph.edges import build_mutual_edges, routing
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table
from celltally.storage import truncate_lineage

# Vote weights are integers so that their sums, and therefore the communities, don't depend on row order.
_MAX_VOTE_WEIGHT = 1_000_000
_FULL_WEIGHT_CONTACTS = 10
_ITERATIONS_PER_CHECKPOINT = 4


def propagate_labels(edges: DataFrame, iterations: int = 8) -> DataFrame:
    """Run label propagation over symmetric edges. Each community is identified by its smallest member.

    In each iteration, every node adopts the label with the most votes from itself and its neighbours. Votes from
    high-degree nodes are down-weighted so that a gateway doesn't merge the whole network into one community.
    """
    edges = truncate_lineage(edges)
    vote_weight = least(
        lit(_MAX_VOTE_WEIGHT),
        ceil(_MAX_VOTE_WEIGHT * _FULL_WEIGHT_CONTACTS / count("*")),
    )
    node_weights = edges.groupBy("src").agg(vote_weight.alias("vote"))
    weighted_edges = truncate_lineage(
        join_lookup(edges, node_weights, "src").unionByName(
            node_weights.withColumn("dst", col("src"))
        )
    )
    labels = node_weights.select(col("src").alias("id"), xxhash64("src").alias("label"))
    with routing(weighted_edges) as send_messages:
        for iteration in range(1, iterations + 1):
            vote_totals = (
                send_messages(labels)
                .groupBy("id", "label")
                .agg(F.sum("vote").alias("votes"))
            )
            labels = vote_totals.groupBy("id").agg(
                max_by("label", struct("votes", "label")).alias("label")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = truncate_lineage(labels)
    communities = labels.groupBy("label").agg(
        F.min("id").alias("community"), count("*").alias("community_size")
    )
    return join_lookup(labels, communities, "label").select(
        col("id").alias("phone_number"), "community", "community_size"
    )


def calling_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `propagate_labels` on the mutual contacts from the CDR history in `data_dir`."""
    return propagate_labels(
        build_mutual_edges(read_table(spark, data_dir, "cdr_history"))
    )
