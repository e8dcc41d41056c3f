"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from celltally.catalog import discover_queries
from celltally.extracts.totals import billed_archive
from celltally.reports.network.capacity import tower_busy_hour
from celltally.reports.quality.feed_health import feed_sequence_gaps
from celltally.sources.archive import load_stored_archive
from tests.builders import aware_utc
from tests.compare import get_physical_plan

REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if ".reports." in query.__module__
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        get_physical_plan(REPORTS[name](spark, odd_dir)),
    )


def test_billing_scans_and_parses_archive_once(spark, data_dir):
    plan = get_physical_plan(billed_archive(spark, data_dir))
    assert plan.count("cdr_capture.parquet") == 1
    assert plan.count("from_json(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(tower_busy_hour(spark, data_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(billingtype,call\)", plan)
    assert "uri" not in re.search("ReadSchema: .*", plan)[0]
    assert "body" not in get_physical_plan(feed_sequence_gaps(spark, data_dir))
    single_hour_df = load_stored_archive(spark, data_dir).read([aware_utc("00:00:00")])
    assert "GreaterThanOrEqual(filepath,2019/02/01/00)" in get_physical_plan(
        single_hour_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_calls",
        "tower_peak_concurrent_calls",
        "impossible_travel",
        "usage_by_plan",
    ],
)
def test_ordered_window_reports_scan_history_once(spark, large_data_dir, name):
    report_df = REPORTS[name](spark, large_data_dir)
    report_df.collect()
    plan = get_physical_plan(report_df)
    executed_scan_ids = set(
        re.findall(r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0])
    )
    history_scan_ids = re.findall(
        r"\((\d+)\) Scan parquet *\nOutput \[\d+\]: \[recordid", plan
    )
    assert len(executed_scan_ids.intersection(history_scan_ids)) == 1
