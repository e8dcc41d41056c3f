"""Tests for ad hoc SQL queries over archived and streaming records."""

import re

import pytest
from pyspark.errors import AnalysisException

from celltally.operators.views import query_messages
from celltally.plans.analyst import site_category_usage
from celltally.streaming.live_sql import live_data_use_windows
from celltally.streaming.warm import finished_call_windows
from tests.builders import make_dataframe, message, record
from tests.compare import assert_rows_equal, get_physical_plan, rows_of

CALL_WINDOWS_SQL = """
SELECT window.start AS window_from, towerid, fromnumber, tonumber, min(eventdate) AS first_call,
       max(eventdate) AS last_call, sum(duration) AS callduration
FROM records LEFT JOIN subscribers ON fromnumber = subscribernumber
WHERE billingtype = 'call'
GROUP BY window(eventdate, '600 seconds'), towerid, fromnumber, tonumber
"""


def get_parsed_json_fields(df):
    return set(
        re.findall(
            r"StructField\((\w+),",
            "".join(re.findall(r"from_json\(.*", get_physical_plan(df))),
        )
    )


def test_sql_call_summary_matches_streaming_job(spark, data_dir):
    assert_rows_equal(
        live_data_use_windows(spark, data_dir, CALL_WINDOWS_SQL),
        rows_of(finished_call_windows(spark, data_dir)),
    )


def test_query_parses_only_referenced_fields(spark, odd_dir):
    result_df = site_category_usage(spark, odd_dir)
    assert get_parsed_json_fields(result_df) == {
        "towerId",
        "fromNumber",
        "billingType",
        "bytes",
        "uri",
    }
    assert len(get_parsed_json_fields(spark.table("records"))) == 12


def test_schema_pruning_preserves_query_results(spark):
    messages_df = make_dataframe(
        spark,
        "cdr_feed",
        [message(record("00:00:00", port=port)) for port in (1, 2, 2)],
    )
    for query, expected_field_count, expected_value in (
        ("SELECT count(*) FROM records", 1, 3),
        ("SELECT count(*) FROM (SELECT DISTINCT * FROM records)", 12, 2),
        ("SELECT count(imei) + (SELECT max(PORT) FROM records) FROM records", 2, 2),
    ):
        result_df = query_messages(query, messages_df)
        assert (len(get_parsed_json_fields(result_df)), rows_of(result_df)) == (
            expected_field_count,
            [(expected_value,)],
        )
    with pytest.raises(AnalysisException, match="`nonsense` cannot be resolved"):
        query_messages("SELECT port, nonsense FROM records", messages_df)
