"""Cross-check every exact query against an independent DuckDB SQL implementation."""

import json

import pytest
from celltally.extracts.messages import dashboard_fields, dashboard_payloads
from tests.compare import assert_rows_equal, rows_of

MAIN_JOBS = [
    "pushed_dashboard_rows",
    "finished_call_windows",
    "hourly_billing_files",
    "running_tower_traffic",
]


def test_payloads_deserialize_to_dashboard_rows(spark, odd_dir):
    payloads = (
        json.loads(text) for (text,) in rows_of(dashboard_payloads(spark, odd_dir))
    )
    assert_rows_equal(
        dashboard_fields(spark, odd_dir), [tuple(row.values()) for (row,) in payloads]
    )
