"""Recommend sites that a subscriber hasn't visited but is likely to, for targeting data offers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from celltally.functions.records import DATA, has_time, is_billing_type, is_non_empty
from celltally.operators.enrich import get_min_value_per_key
from celltally.operators.skew import join_lookup
from celltally.sources.tables import TRAINING_CUTOFF, read_tables
from celltally.storage import truncate_lineage, materialize

# Interest in a category grows superlinearly with the number of its sites visited, as isolated visits are mostly noise.
_INTEREST_EXPONENT = 1.5
_GENERAL_INTEREST = 8.0
_ALL_SITES = "all"


def recommend_sites(
    history: DataFrame,
    websites: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
    top_k: int = 5,
) -> DataFrame:
    """Return each number's top unvisited sites, based on visits before `cutoff`. `hit` marks those visited later.

    A site's score is its popularity, weighted by the number's interest in its category. Candidates therefore come
    from popularity rankings (`shelf`): one per category and one overall. If a number has visited n sites in a
    ranking, its best unvisited sites are among the first n + `top_k`. Scoring only those candidates is exact, and
    the cost scales with visits instead of with numbers times sites. Each ranking is bounded by the size of `websites`.
    """
    is_before_cutoff = col("eventdate") < lit(cutoff)
    records = history.filter(
        is_billing_type(DATA) & has_time() & is_non_empty("fromnumber")
    )
    visits = truncate_lineage(
        join_lookup(
            records, get_min_value_per_key(websites, "uri", "category"), "uri", "inner"
        )
        .groupBy("fromnumber", "uri", "category")
        .agg(
            bool_or(is_before_cutoff).alias("known"),
            bool_or(~is_before_cutoff).alias("hit"),
        )
    )
    ranking_keys = array(lit(_ALL_SITES), concat_ws(" ", lit("category"), "category"))
    training_visits = visits.filter("known").withColumn("shelf", explode(ranking_keys))

    ranking_window = Window.partitionBy("shelf")
    visitors = col("visitors")
    ranked_sites = materialize(
        training_visits.groupBy("shelf", "uri")
        .agg(count("*").alias("visitors"))
        .withColumn(
            "place", row_number().over(ranking_window.orderBy(visitors.desc(), "uri"))
        )
        .withColumn("shelf_share", visitors / F.sum(visitors).over(ranking_window))
        .withColumn(
            "overall_share", F.min("shelf_share").over(Window.partitionBy("uri"))
        )
    )
    candidate_ranks = (
        training_visits.groupBy("fromnumber", "shelf")
        .agg(count("*").cast("int").alias("visited"))
        .withColumn("place", explode(sequence(lit(1), col("visited") + top_k)))
    )
    interest = when(col("shelf") == _ALL_SITES, 0).otherwise(
        col("visited") ** _INTEREST_EXPONENT
    )
    score = _GENERAL_INTEREST * col("overall_share") + interest * col("shelf_share")
    scored = join_lookup(
        candidate_ranks, ranked_sites, ["shelf", "place"], "inner"
    ).select("fromnumber", "uri", score.alias("score"))
    return (
        scored.unionByName(visits.drop("category"), allowMissingColumns=True)
        .groupBy("fromnumber", "uri")
        .agg(
            F.max("score").alias("score"),
            count_if("known").alias("known"),
            (count_if("hit") > 0).alias("hit"),
        )
        .filter(col("score").isNotNull() & (col("known") == 0))
        .withColumn(
            "site_rank",
            row_number().over(
                Window.partitionBy("fromnumber").orderBy(desc("score"), "uri")
            ),
        )
        .filter(col("site_rank") <= top_k)
        .select("fromnumber", "site_rank", "uri", "hit")
    )


def site_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `recommend_sites` on the CDR history and websites in `data_dir`."""
    return recommend_sites(*read_tables(spark, data_dir, "cdr_history", "websites"))
