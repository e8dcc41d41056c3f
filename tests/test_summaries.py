"""Tests for summaries and dashboard payloads against hand-calculated results for twelve records."""

import json

import pytest
from pyspark.sql.functions import lit

from celltally.functions.geo import format_coordinate
from celltally.functions.rating import volume
from celltally.operators.dashboard import build_dashboard_rows, serialize_payloads
from celltally.operators.decode import decode_records
from celltally.operators.enrich import repeated_subscribers
from celltally.operators.summaries import (
    build_call_documents,
    build_subscriber_summary,
    tower_traffic,
    aggregate_call_windows,
)
from celltally.schemas import (
    BILLING_SUMMARY_SCHEMA,
    CALL_DOCUMENT_SCHEMA,
    DASHBOARD_ROW_SCHEMA,
)
from tests.builders import naive_utc, make_dataframe, message, record
from tests.compare import assert_rows_equal, rows_of

BODIES = [
    record("00:01:00", toNumber="B", duration=60, imei="351"),
    record("00:09:59.999", toNumber="B", duration=30, uri="x.example"),
    record("00:05:00", toNumber="B", duration=10, towerId="T2"),
    record("00:10:00", toNumber="B", duration=5),
    record("00:02:00", caller="C", toNumber="A", duration=7, towerId="T9"),
    record("00:03:00", "sms", toNumber="B", duration=0),
    record(None, "sms", toNumber="B", duration=0),
    record("00:04:00", "data", bytes=2048, uri="x.example", toNumber="B"),
    record("00:06:00", "data", bytes=1024, uri="x.example", towerId="T2"),
    record("00:07:00", "data", "B", bytes=512, uri="y.example", towerId="T2"),
    record("00:08:00", "Call", toNumber="B", duration=99),
    b"oops",
]
ADDRESS = '2 "Bay" St\\\nŌra'
PROMO = {"uri": "x.example", "offer": "promo", "costpermb": 0.5}


@pytest.fixture(scope="module")
def records(spark):
    return decode_records(make_dataframe(spark, "cdr_feed", map(message, BODIES)))


@pytest.fixture(scope="module")
def towers(spark):
    south_tower = {
        "towerid": "T2",
        "name": "South",
        "address": ADDRESS,
        "longitude": -137.76999,
        "latitude": -41.0,
    }
    return make_dataframe(
        spark,
        "towers",
        [{"towerid": "T1", "name": "North"}, south_tower, {"name": "Nowhere"}],
    )


def subscribers(spark, numbers):
    return make_dataframe(
        spark, "subscribers", ({"subscribernumber": number} for number in numbers)
    )


def test_billing_summary(spark, records):
    summary_df = build_subscriber_summary(
        records, subscribers(spark, "AB"), make_dataframe(spark, "offers", [PROMO])
    )
    assert summary_df.schema.simpleString() == BILLING_SUMMARY_SCHEMA.simpleString()
    assert_rows_equal(
        summary_df,
        [
            (
                naive_utc("00:01:00"),
                "call",
                "A",
                "B",
                105,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                naive_utc("00:02:00"),
                "call",
                "C",
                "A",
                7,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                naive_utc("00:03:00"),
                "sms",
                "A",
                "B",
                None,
                1,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                naive_utc("00:04:00"),
                "data",
                "A",
                None,
                None,
                None,
                "x.example",
                3.0,
                1.0,
                1.5,
                "",
                "promo",
            ),
            (
                naive_utc("00:07:00"),
                "data",
                "B",
                None,
                None,
                None,
                "y.example",
                0.5,
                None,
                None,
                "",
                None,
            ),
        ],
    )


def test_duplicate_lookup_keys_multiply_billed_amounts(spark, records):
    offers_df = make_dataframe(
        spark, "offers", [PROMO, {**PROMO, "offer": "night", "costpermb": 0.25}]
    )
    summary_df = build_subscriber_summary(
        records, subscribers(spark, "AAB"), offers_df
    ).filter("SubscriberNumber = 'A'")
    assert_rows_equal(
        summary_df.select(
            "CallDuration", "SMSCount", "MB", "CostPerMB", "URICost", "DataOffer"
        ),
        [
            (210, None, None, None, None, None),
            (None, 2, None, None, None, None),
            (None, None, 6.0, 2.0, 3.0, "promo"),
            (None, None, 6.0, 1.0, 1.5, "night"),
        ],
    )


def test_call_documents_contain_first_and_last_call_times_per_half_open_window(
    spark, records
):
    documents_df = build_call_documents(
        aggregate_call_windows(records, repeated_subscribers(subscribers(spark, "AB")))
    )
    assert documents_df.schema.simpleString() == CALL_DOCUMENT_SCHEMA.simpleString()
    windows = [
        ("00:01:00.000", "00:09:59.999", "A", "B", 90),
        ("00:05:00.000", "00:05:00.000", "A", "B", 10),
        ("00:10:00.000", "00:10:00.000", "A", "B", 5),
        ("00:02:00.000", "00:02:00.000", "C", "A", 7),
    ]
    format_timestamp = "2019-02-01T{}Z".format
    null_fields = [None] * 6
    expected = [
        (format_timestamp(first), format_timestamp(last), "call", *rest, *null_fields)
        for first, last, *rest in windows
    ]
    assert_rows_equal(documents_df, expected)


def test_tower_traffic_counts_every_message(records, towers):
    assert_rows_equal(
        tower_traffic(records, towers),
        [(2048, 7, "North"), (1536, 3, "South"), (None, 2, None)],
    )


def test_payloads_are_json_with_all_keys_and_redacted_imei(records, towers):
    payloads = [
        json.loads(payload_json)
        for (payload_json,) in rows_of(
            serialize_payloads(build_dashboard_rows(records, towers))
        )
    ]
    assert [[list(row) for row in payload] for payload in payloads] == [
        [DASHBOARD_ROW_SCHEMA.names]
    ] * len(BODIES)
    rows_by_event_time = {row["eventDate"]: row for (row,) in payloads}
    assert {row["imei"] for row in rows_by_event_time.values()} == {""}
    south_row = rows_by_event_time["2019-02-01T00:05:00.000Z"]
    assert list(south_row.values())[2:7] == [
        "South",
        ADDRESS,
        None,
        "-137.76999",
        "-41.0",
    ]


def test_format_coordinate_avoids_scientific_notation(spark):
    formatted_df = spark.range(1).select(
        *(format_coordinate(lit(value)) for value in (0.0005, -1.25e-7, 1e7, 0.0))
    )
    assert rows_of(formatted_df.toDF(*"abcd")) == [
        ("0.0005", "-0.000000125", "10000000.0", "0.0")
    ]


def test_billing_unit_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        volume("bytes", 0)
