"""Join labels to per-document metrics without shuffling the document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

MAX_BROADCAST_IDS = 1_000_000


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row of `doc_id` and boolean `label` per document whose 0/1 labels agree, ignoring other values and nulls."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    consensus_label = when(F.min("label") == F.max("label"), F.max("label") == 1)
    return valid_labels.groupBy("doc_id").agg(consensus_label.alias("label")).dropna()


def is_in_fold(salt: str, num_folds: int) -> Column:
    """Return a predicate that selects one in `num_folds` documents by id hash, independently for each salt."""
    return pmod(xxhash64(lit(salt), "doc_id"), lit(num_folds)) == 0


def measure_labelled(
    documents: DataFrame,
    labels: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `compute_metrics` to the labelled documents and join the result to their labels on `doc_id`.

    With at most MAX_BROADCAST_IDS labels, a broadcast semi join filters the documents during the scan. Otherwise,
    metrics are computed for every document and the final join drops the unlabelled ones. The result is the same.
    """
    if labels.count() <= MAX_BROADCAST_IDS:
        documents = documents.join(
            broadcast(labels.select("doc_id")), "doc_id", "left_semi"
        )
    return compute_metrics(documents).join(labels, "doc_id")
