"""Cluster subscribers into segments with similar call, SMS and data usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from celltally.functions.records import (
    BILLABLE_TYPES,
    USAGE_MEASURES,
    is_billing_type,
    is_non_empty,
    build_usage_aggregates,
)
from celltally.operators.copies import deduplicate_records
from celltally.sources.tables import read_table
from celltally.storage import truncate_lineage

_SCALED_COLUMNS = [f"scaled_{name}" for name in USAGE_MEASURES]

Centroid = list[float]


def segment_subscribers(
    history: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each number's usage and segment, using k-means on the standardised logarithms of the five measures.

    Segments are numbered from the lightest users to the heaviest.
    """
    billable = history.filter(
        is_non_empty("fromnumber") & is_billing_type(*BILLABLE_TYPES)
    )
    records = deduplicate_records(
        billable, "fromnumber", "billingtype", "duration", "bytes"
    )
    usage = truncate_lineage(
        records.groupBy("fromnumber").agg(*build_usage_aggregates())
    )
    if usage.isEmpty():
        return usage.withColumn("segment", lit(0))
    points = _standardise_usage(usage)
    vectors = points.select(array_to_vector(array(*_SCALED_COLUMNS)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.02).fit(vectors)
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return points.select(
        *usage.columns, _find_nearest_centroid(centroids)["segment"].alias("segment")
    )


def _standardise_usage(usage: DataFrame) -> DataFrame:
    log_measures = [log1p(name) for name in USAGE_MEASURES]
    stats = usage.agg(
        *(
            struct(avg(measure), stddev_pop(measure), F.min(measure) < F.max(measure))
            for measure in log_measures
        )
    ).first()
    return usage.withColumns(
        {
            name: (measure - mean) / stddev if has_variance else lit(0.0)
            for name, measure, (mean, stddev, has_variance) in zip(
                _SCALED_COLUMNS, log_measures, stats
            )
        }
    )


def _find_nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's `segment`."""
    candidates = (
        struct(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(_SCALED_COLUMNS, centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed the clusters that k-means left empty with the points farthest from their nearest centroid.

    Stops short of `num_clusters` if every point already coincides with a centroid.
    """
    while True:
        centroids = sorted(centroids, key=sum)
        assignments = points.withColumn("nearest", _find_nearest_centroid(centroids))
        farthest_by_segment = dict(
            assignments.groupBy("nearest.segment")
            .agg(F.max(array("nearest.distance", *_SCALED_COLUMNS)))
            .collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, *point = max(farthest_by_segment.values())
        if len(centroids) == num_clusters or distance == 0:
            return centroids
        centroids.append(point)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `segment_subscribers` on the CDR history in `data_dir`."""
    return segment_subscribers(read_table(spark, data_dir, "cdr_history"))
