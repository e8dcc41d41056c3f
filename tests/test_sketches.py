"""Tests that compare sketch estimates with exact results."""

import math
from collections import Counter

import pytest

from celltally.reports.sketches.audience import (
    estimate_rolling_audience,
    site_audience,
    store_daily_sketches,
)
from celltally.reports.sketches.destinations import (
    estimate_heavy_hitters,
    heavy_destinations,
)
from celltally.reports.sketches.percentiles import usage_percentiles
from celltally.streaming.tower_load import hourly_tower_callers
from tests.builders import make_dataframe, message, write_tables
from tests.compare import rows_of


@pytest.fixture(params=["odd_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(pairs):
    assert (
        sum(abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs)
        >= 0.95 * len(pairs)
        > 0
    )
    assert all(
        abs(estimate - exact) <= max(3, 0.15 * exact) for estimate, exact in pairs
    )


def index_by_key(rows):
    return {row[:2]: row[2:] for row in rows}


def test_caller_estimate_is_unaffected_by_duplicates_and_order(spark, tmp_path):
    messages = [message({"fromNumber": str(number)}) for number in range(20_000)]
    data_dirs = write_tables(tmp_path / "a", cdr_feed=messages), write_tables(
        tmp_path / "b", cdr_feed=messages[::-1] * 2
    )
    estimate, estimate_with_duplicates = (
        rows_of(hourly_tower_callers(spark, path))[0][-1] for path in data_dirs
    )
    assert estimate == estimate_with_duplicates == pytest.approx(20_000, rel=0.05)


def test_sketch_size_is_bounded_for_large_audience(spark, tmp_path):
    history_df = spark.range(400_000).selectExpr(
        "'data' AS billingtype",
        "'a.example' AS uri",
        "timestamp_seconds(id div 200000 * 86400) AS eventdate",
        "string(id % 300000) AS fromnumber",
    )
    sketches_df = store_daily_sketches(
        history_df,
        make_dataframe(spark, "websites", [{"uri": "a.example"}]),
        str(tmp_path),
    )
    assert all(len(sketch) < 9000 for *_, sketch in rows_of(sketches_df))
    *_, daily_visitors, weekly_visitors = max(
        rows_of(estimate_rolling_audience(sketches_df))
    )
    assert_counts_close([(daily_visitors, 200_000), (weekly_visitors, 300_000)])


def assert_heavy_hitters(estimated_counts, exact_counts):
    estimates = index_by_key(estimated_counts)
    exact = index_by_key(exact_counts)
    totals = Counter()
    for (billing_type, _), (count,) in exact.items():
        totals[billing_type] += count
    assert (
        estimates.keys()
        >= {key for key, (count,) in exact.items() if count >= 0.002 * totals[key[0]]}
        > set()
    )
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[0]]
        assert exact[key][0] >= 0.001 * total >= abs(estimate - exact[key][0])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    history_df = spark.range(500_000).selectExpr(
        "'sms' AS billingtype",
        "'' AS uri",
        "string(if(id % 500 < 40, -(id % 500), id)) AS tonumber",
    )
    exact_counts = rows_of(history_df.groupBy("billingtype", "tonumber").count())
    assert_heavy_hitters(rows_of(estimate_heavy_hitters(history_df)), exact_counts)
