"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from celltally.llm.labels import get_binary_labels, is_in_fold, measure_labelled
from celltally.llm.runtime import apply_to_column, workspace
from celltally.llm.text_cnn import CnnSettings, TextCnn, hash_words, train_cnn
from celltally.llm.words import hash_shingles
from celltally.operators.skew import join_group_totals
from celltally.storage import StagingTables, materialize

DEFAULT_THRESHOLD = 0.7
CALIBRATION_FOLDS = 8
THRESHOLD_STEPS = 100
# Minimum number of calibration documents per class for a language to get its own threshold.
MIN_CALIBRATION_DOCUMENTS = 10


@dataclass(frozen=True)
class ToxicityFilter:
    """A broadcast `TextCnn` model and a lookup table of `threshold` by `lang`."""

    model: Broadcast[TextCnn]
    thresholds: DataFrame

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row as a `document` struct with a `score` (0 to 1), its language's `threshold` and a `toxic` flag.

        The score depends only on the text, which is never truncated. Null text is scored as empty, and duplicate rows
        get the same score. Scores at or above the threshold are toxic. Languages without a threshold use
        DEFAULT_THRESHOLD. Input columns are nested in `document`, so their names cannot collide with the output
        columns. Empty input returns no rows.
        """
        scored_df = _score_documents(
            documents, self.model, struct("*").alias("document")
        )
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        return join_group_totals(scored_df, self.thresholds, ["lang"]).select(
            "document",
            "score",
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("toxic"),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 4_000,
    max_training_words: int = 6_000_000,
    settings: CnnSettings = CnnSettings(),
) -> ToxicityFilter:
    """Train the classifier on `labels.toxic` (0 or 1) and calibrate a threshold for each value of `documents.lang`.

    Training uses full texts, sampled by a hash of their ids and capped by `max_examples_per_class` and
    `max_training_words`. Texts longer than a tenth of the word budget are excluded. All labelled documents outside
    the sample, at least one of CALIBRATION_FOLDS folds, form the holdout set used for calibration.

    Null and conflicting labels are ignored, and a null `lang` is treated as a separate language. If either class has
    no examples, as with empty input, no document is classified as toxic.
    """
    spark = documents.sparkSession
    with workspace(spark) as staging:
        labels_df = staging.write(
            get_binary_labels(labels, "toxic").join(
                documents.select("doc_id"), "doc_id", "left_semi"
            )
        )
        sample_df = staging.write(_sample_per_class(labels_df, max_examples_per_class))
        train_texts, train_labels = _collect_training_examples(
            documents, sample_df, max_training_words, staging
        )
        model = spark.sparkContext.broadcast(
            train_cnn(train_texts, train_labels, settings)
        )
        holdout_df = labels_df.join(broadcast(sample_df), "doc_id", "left_anti")
        scored_df = measure_labelled(
            documents,
            holdout_df,
            partial(_score_documents, model=model, carried=col("doc_id")),
        )
        return ToxicityFilter(
            model, materialize(calibrate_language_thresholds(scored_df))
        )


def calibrate_language_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return the `score` threshold per `lang` that minimizes errors against `label`, using the median on ties."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("level")
    histogram_df = scored_df.groupBy("lang", "label", score_bin).count()

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        histogram_df.withColumn(
            "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            count_documents((col("level") >= col("step")) != col("label")).alias(
                "errors"
            ),
            least(count_documents(col("label")), count_documents(~col("label"))).alias(
                "rarer_class"
            ),
        )
        .filter(col("rarer_class") >= MIN_CALIBRATION_DOCUMENTS)
        .groupBy("lang", "errors")
        .agg(expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY step)").alias("step"))
        .groupBy("lang")
        .agg((min_by("step", "errors") / THRESHOLD_STEPS).alias("threshold"))
    )


def _score_documents(
    documents: DataFrame, model: Broadcast[TextCnn], carried: Column
) -> DataFrame:
    score = apply_to_column(
        documents.sparkSession, lambda texts: model.value.score(texts), "text", "double"
    )
    return documents.select(carried, "lang", score.alias("score"))


def _sample_per_class(labels_df: DataFrame, max_per_class: int) -> DataFrame:
    candidates_df = labels_df.filter(
        ~is_in_fold("toxicity calibration", CALIBRATION_FOLDS)
    ).withColumn("draw", xxhash64("doc_id"))
    toxic_df, non_toxic_df = (
        candidates_df.filter(col("label") == label).orderBy("draw").limit(max_per_class)
        for label in (True, False)
    )
    return toxic_df.union(non_toxic_df)


def _collect_training_examples(
    documents: DataFrame, sample_df: DataFrame, max_words: int, staging: StagingTables
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the sample's hashed texts and labels, dropping near-duplicates per class, up to `max_words` in total."""
    hashed = apply_to_column(
        documents.sparkSession, _hash_examples, "text", "family long, buckets binary"
    )
    sampled_texts_df = documents.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    examples_df = staging.write(
        sampled_texts_df.select("label", "draw", hashed.alias("hashed"))
        .groupBy("label", "hashed.family")
        .agg(F.min(struct("draw", "hashed.buckets")).alias("first"))
        .select(
            "label", "family", "first.*", (length("first.buckets") / 8).alias("words")
        )
        .filter(col("words") <= max_words / 10)
    )
    keys = ["draw", "family"]
    running_totals_df = examples_df.select(
        *keys, F.sum("words").over(Window.orderBy(*keys)).alias("spent")
    )
    within_budget_df = broadcast(running_totals_df.filter(col("spent") <= max_words))
    rows = sorted(
        examples_df.join(within_budget_df, keys, "left_semi")
        .select(*keys, "label", "buckets")
        .collect()
    )
    texts = [np.frombuffer(row.buckets, np.int32).reshape(-1, 2) for row in rows]
    return texts, np.array([row.label for row in rows], bool)


def _hash_examples(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash (`family`) and hashed word features (`buckets`).

    Near-duplicates usually share a MinHash, so it serves as the deduplication key. Training on many copies of a text
    would make all of its words look toxic.
    """
    words, buckets = hash_words(texts)
    shingle_hashes = (
        hash_shingles(hashes, min(max(len(hashes), 1), 5))
        for hashes in words.by_text(words.hashes())
    )
    min_hashes = np.array(
        [hashes.min(initial=np.iinfo(np.uint64).max) for hashes in shingle_hashes],
        np.uint64,
    )
    packed_buckets = pa.array(
        [text_buckets.tobytes() for text_buckets in words.by_text(buckets)], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [min_hashes.view(np.int64), packed_buckets], ["family", "buckets"]
    )
