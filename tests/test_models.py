"""Tests for model accuracy on holdout data and for leakage of that data into training."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from celltally.models.call_prices import call_cost_estimate
from celltally.models.churn import churn_risk
from celltally.models.fraud import fraud_risk, score_fraud
from celltally.models.load_forecast import tower_load_forecast
from celltally.models.recommendations import site_recommendations
from celltally.models.segments import segment_subscribers, usage_segments
from celltally.models.takeovers import score_takeovers, takeover_scores
from celltally.models.unusual_usage import unusual_usage_scores
from celltally.sources.tables import TRAINING_CUTOFF, read_table
from celltally.streaming.fraud_scores import live_fraud_scores
from tests.builders import naive_utc, make_dataframe, stored
from tests.compare import assert_rows_equal, rows_of

HOLDOUT_LABELS_SQL = """SELECT subscribernumber, bool_or(fraud) FROM fraud_cases
                       WHERE fraud IS NOT NULL AND right(subscribernumber, 1) IN ('0', '1', '2') GROUP BY ALL"""


@pytest.fixture(scope="module")
def odd_history(spark, odd_dir):
    return read_table(spark, odd_dir, "cdr_history")


@pytest.fixture(scope="module")
def odd_past(odd_history):
    return odd_history.filter(col("eventdate") < lit(TRAINING_CUTOFF))


def compute_roc_auc(labels_and_scores) -> float:
    labels, scores = map(np.array, zip(*labels_and_scores))
    return float(np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_fraud_risk_meets_holdout_auc_threshold(spark, large_data_dir):
    holdout_df = fraud_risk(spark, large_data_dir).filter(
        "held_out AND verdict IS NOT NULL"
    )
    assert compute_roc_auc(rows_of(holdout_df.select("verdict", "risk"))) >= 0.85


def test_fraud_risk_defaults_to_half_without_labels(spark, odd_history):
    assert_rows_equal(
        score_fraud(odd_history, make_dataframe(spark, "fraud_cases"))
        .select("risk")
        .distinct(),
        [(0.5,)],
    )


def test_churn_risk_meets_auc_threshold(spark, large_data_dir):
    assert (
        compute_roc_auc(
            rows_of(churn_risk(spark, large_data_dir).select("churned", "risk"))
        )
        >= 0.75
    )


def test_call_cost_estimates_are_within_tolerance_on_holdout(spark, large_data_dir):
    calls = rows_of(
        call_cost_estimate(spark, large_data_dir)
        .filter("held_out")
        .select("cost", "estimate")
    )
    assert (
        np.mean(
            [abs(estimate - cost) <= max(0.02, 0.25 * cost) for cost, estimate in calls]
        )
        >= 0.95
    )


def test_load_forecast_beats_seasonal_naive_baseline(spark, large_data_dir):
    *_, actual, last_week, forecast = map(
        np.array, zip(*rows_of(tower_load_forecast(spark, large_data_dir)))
    )
    assert np.abs(forecast - actual).sum() <= 0.95 * np.abs(last_week - actual).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    rows = np.array([row[1:] for row in rows_of(usage_segments(spark, data_dir))])
    log_features = np.log1p(rows[:, :5])
    labels = rows[:, 5]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_segment_count_matches_distinct_usage_profiles(spark, kinds):
    sms_counts = {f"alike{i}": 1 for i in range(50 * min(kinds, 1))} | {
        f"other{i}": i for i in range(2, kinds + 1)
    }
    history = [
        stored(None, "sms", number)
        for number, count in sms_counts.items()
        for _ in range(count)
    ]
    history += [stored(None, "mms", "ignored"), stored(None, "sms", "")]
    segments_df = segment_subscribers(
        make_dataframe(spark, "cdr_history", history + history[:3])
    )
    assert_rows_equal(
        segments_df,
        [
            (number, 0, count, 0, 0, 0, count - 1)
            for number, count in sms_counts.items()
        ],
    )


def assert_valid_recommendations(rows, train_visits, holdout_visits):
    sites = set().union(*train_visits.values())
    ranks = [
        (number, rank + 1)
        for number, seen in train_visits.items()
        for rank in range(min(5, len(sites) - len(seen)))
    ]
    assert_rows_equal([row[:2] for row in rows], ranks)
    assert len({(number, uri) for number, _, uri, _ in rows}) == len(rows)
    assert all(
        uri in sites and uri not in train_visits[number] for number, _, uri, _ in rows
    )
    assert all(hit == (uri in holdout_visits[number]) for number, _, uri, hit in rows)


def test_unseen_contacts_score_higher_against_stable_baseline(spark):
    history = [
        stored(naive_utc("00:00", f"2019-01-0{day}"), tonumber="B", towerid=None)
        for day in (1, *range(1, 10))
    ]
    recent = [
        stored(naive_utc("09:00"), caller=caller, tonumber=callee, towerid=None)
        for caller in "AN"
        for callee in "BCCD"
    ]
    scores_df = score_takeovers(
        make_dataframe(spark, "cdr_history", history),
        make_dataframe(spark, "cdr_recent", recent),
        threshold=2,
    )

    def log_likelihood_ratio(num_unseen, baseline_rate):
        p_takeover, p_baseline = (
            mean**num_unseen / (1 + mean) ** (num_unseen + 1)
            for mean in (baseline_rate + 4, baseline_rate)
        )
        return round(math.log(p_takeover / p_baseline), 4)

    expected = [
        ("A", 9, 2, log_likelihood_ratio(2, 1 / 10), True),
        ("N", 0, 3, log_likelihood_ratio(3, 1), False),
    ]
    assert_rows_equal(
        scores_df.select(
            "fromnumber", "baseline_days", "strange_contacts", "score", "suspect"
        ),
        expected,
    )
