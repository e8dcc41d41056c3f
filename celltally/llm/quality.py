"""Quality rules with cutoffs calibrated to a guaranteed bound on the false rejection rate.

Calibration uses split fixed-sequence testing (Angelopoulos et al., "Learn then Test"). A tuning split of the labels
yields a sequence of increasingly strict candidate cutoffs per stratum. The candidates are then validated on held-out
good documents using exact binomial bounds, and the strictest cutoffs that pass are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    median,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from celltally.llm.binomial import clopper_pearson_upper_bound
from celltally.llm.labels import get_binary_labels, is_in_fold, measure_labelled
from celltally.llm.runtime import workspace
from celltally.llm.signals import SIGNALS, compute_text_signals
from celltally.operators.skew import join_group_totals
from celltally.storage import materialize

# Thresholds for the base rules, which apply regardless of the labels.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

GRID_STEPS = 20
TUNING_FOLDS = 4
# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
FALSE_REJECTION_COST = 5


@dataclass(frozen=True)
class QualityRule:
    """A threshold on the ratio of two signals, with a cutoff tunable between `loosest` and `tightest`."""

    name: str
    counted: str
    per: str
    loosest: float
    tightest: float

    def cutoff(self, tightness: Column) -> Column:
        """Interpolate the cutoff between `loosest` (tightness 0) and `tightest` (tightness 1)."""
        return self.loosest + tightness * (self.tightest - self.loosest)

    def rejects(self, cutoff: Column) -> Column:
        """Return whether a row's signals violate the rule, or null if the cutoff is null."""
        ratio = try_divide(self.counted, self.per)
        return ratio > cutoff if self.loosest > self.tightest else ratio < cutoff


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", loosest=1.0, tightest=0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", loosest=0.9, tightest=0.3),
    QualityRule("capitals", "n_capitals", "word_chars", loosest=0.9, tightest=0.2),
    QualityRule("digits", "n_digits", "word_chars", loosest=0.9, tightest=0.3),
    QualityRule("long_words", "word_chars", "n_words", loosest=30.0, tightest=10.0),
    QualityRule("short_words", "word_chars", "n_words", loosest=1.0, tightest=3.0),
)


@dataclass(frozen=True)
class QualityFilter:
    """Quality rules and their certified cutoffs.

    `cutoffs` has one row per certified stratum: `stratum`, `cutoffs` by rule name, the number of good documents
    `tested`, their `false_rejections`, and `risk_bound`, an upper bound on the stratum's true false rejection rate.
    """

    rules: Sequence[QualityRule]
    stratum: str
    cutoffs: DataFrame

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return each row as `document`, with its SIGNALS, `base_failed`, `kept`, `failed_rules` and `risk_bound`.

        Texts are never truncated; null and empty texts fail the base rules. A ratio equal to its cutoff passes.
        Duplicate rows get the same result. In a stratum without certified cutoffs, only the base rules apply and
        `risk_bound` is null. Extra columns are preserved in the `document` struct regardless of their names. Empty
        input returns no rows.
        """
        signals_df = _compute_quality_signals(
            documents, self.stratum, struct("*").alias("document")
        )
        failed_rules = _list_failed_rules(self.rules)
        return join_group_totals(signals_df, self.cutoffs, ["stratum"]).select(
            "document",
            *SIGNALS,
            "base_failed",
            (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
            "risk_bound",
        )


def calibrate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> QualityFilter:
    """Calibrate cutoffs on all labelled documents; `labels.quality` is 1 for good and 0 for bad.

    With probability `confidence`, simultaneously across all strata, the combined rules reject at most
    `max_false_rejection` of the good documents that pass the base rules. A Bonferroni correction is applied across
    strata. Steps within a stratum need no correction: they are nested, so the passing steps form a prefix of a fixed
    sequence.

    Null is treated as a separate stratum. A stratum with too few labels for the guarantee gets no cutoffs, and empty
    input produces none. Null and conflicting labels are ignored, and documents are deduplicated.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    with workspace(documents.sparkSession) as staging:
        binary_labels = staging.write(get_binary_labels(labels, "quality"))
        labelled = measure_labelled(
            documents,
            binary_labels,
            lambda df: _compute_quality_signals(df, stratum, col("doc_id")),
        )
        labelled = staging.write(labelled.filter(~col("base_failed")).distinct())
        is_held_out = col("label") & ~is_in_fold("quality tuning", TUNING_FOLDS)
        candidates = staging.write(
            _propose_cutoffs(labelled.filter(~is_held_out), rules)
        )
        n_strata = candidates.count() // GRID_STEPS
        evaluated = _validate_cutoffs(
            labelled.filter(is_held_out),
            candidates,
            rules,
            (1 - confidence) / max(n_strata, 1),
        )
        certified = evaluated.filter(col("risk_bound") <= max_false_rejection)
        tightest = max_by(
            struct("cutoffs", "tested", "false_rejections", "risk_bound"), "step"
        ).alias("tightest")
        cutoffs = (
            certified.groupBy("stratum").agg(tightest).select("stratum", "tightest.*")
        )
        return QualityFilter(rules, stratum, materialize(cutoffs))


def _compute_quality_signals(
    documents: DataFrame, stratum: str, carried: Column
) -> DataFrame:
    signals = compute_text_signals(documents.sparkSession, "text").alias("signals")
    signals_df = (
        documents.select(carried, col(stratum).alias("stratum"), signals)
        .select("*", "signals.*")
        .drop("signals")
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return signals_df.withColumn("base_failed", base_failed)


def _list_failed_rules(rules: Sequence[QualityRule]) -> Column:
    cutoffs = col("cutoffs")
    return array_compact(
        array(*(when(rule.rejects(cutoffs[rule.name]), rule.name) for rule in rules))
    )


def _expand_cutoff_steps(
    df: DataFrame, rules: Sequence[QualityRule], targets: Sequence[Column]
) -> DataFrame:
    """Explode each row into one per grid step, with `cutoffs` ranging from loosest to each rule's target tightness."""
    progress = col("step") / GRID_STEPS
    cutoffs = struct(
        *(
            rule.cutoff(target * progress).alias(rule.name)
            for rule, target in zip(rules, targets)
        )
    )
    return df.withColumn("step", explode(sequence(lit(1), lit(GRID_STEPS)))).withColumn(
        "cutoffs", cutoffs
    )


def _propose_cutoffs(tuning_df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Generate candidate steps up to each rule's median highest-gain cutoff. Rules with no gain stay disabled."""
    gain = when(col("label"), -FALSE_REJECTION_COST * TUNING_FOLDS).otherwise(1)
    targets_df = (
        _expand_cutoff_steps(tuning_df, rules, [lit(1)] * len(rules))
        .withColumn("rule", explode(_list_failed_rules(rules)))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum(gain).alias("gain"))
        .filter("gain > 0")
        .groupBy("stratum", "rule", "gain")
        .agg((median("step") / GRID_STEPS).alias("tightness"))
        .groupBy("stratum")
        .agg(
            *(
                max_by("tightness", when(col("rule") == r.name, col("gain"))).alias(
                    r.name
                )
                for r in rules
            )
        )
    )
    return _expand_cutoff_steps(
        targets_df, rules, [col(rule.name) for rule in rules]
    ).select("stratum", "step", "cutoffs")


def _validate_cutoffs(
    good_documents: DataFrame,
    candidates: DataFrame,
    rules: Sequence[QualityRule],
    alpha: float,
) -> DataFrame:
    @arrow_udf("double")
    def compute_risk_bound(n_rejected: pa.Array, n_tested: pa.Array) -> pa.Array:
        return pa.array(
            [
                clopper_pearson_upper_bound(*counts, alpha)
                for counts in zip(n_rejected.to_pylist(), n_tested.to_pylist())
            ]
        )

    return (
        join_group_totals(good_documents, candidates, ["stratum"])
        .filter(col("step").isNotNull())
        .groupBy("stratum", "step", "cutoffs")
        .agg(
            count("*").alias("tested"),
            count_if(size(_list_failed_rules(rules)) > 0).alias("false_rejections"),
        )
        .withColumn(
            "risk_bound",
            compute_risk_bound.asNondeterministic()("false_rejections", "tested"),
        )
    )
