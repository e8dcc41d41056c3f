"""Tests for ten-minute call summaries. Queries are stopped and restarted after each input batch."""

import json
from pathlib import Path

import pytest

from celltally.extracts.streams import finished_call_counts
from celltally.operators.skew import BROADCAST_LIMIT_SETTING
from celltally.schemas import CALL_DOCUMENT_SCHEMA
from celltally.sinks.documents import DocumentStore
from celltally.streaming.warm import (
    delivery_per_listing,
    finished_call_windows,
    guarded_call_windows,
    run_warm_with_quarantine,
    run_open_windows,
    run_warm,
)
from tests.builders import (
    naive_utc,
    message,
    record,
    settings,
    write_lookup_table,
    write_tables,
)
from tests.compare import assert_rows_equal, count_shuffled_rows

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def subscribers(tmp_path):
    return write_lookup_table(
        tmp_path / "subscribers.json", [{"SubscriberNumber": "A"}]
    )


def call(event_time, duration_seconds):
    return message(record(event_time, toNumber="B", duration=duration_seconds))


def test_windows_include_late_calls_within_watermark_and_are_written_once(
    spark, feed, subscribers
):
    store = DocumentStore(feed.output)

    def process_and_read(*messages):
        feed.deliver(*messages)
        run_warm(
            spark, feed.consumer, subscribers, store, keep_keys=True
        ).awaitTermination()
        return store.read(spark).select("window_from", "callduration")

    assert_rows_equal(
        process_and_read(
            call("00:01:00", 1),
            call("00:19:59.999", 10),
            message(record("05:00:00", "sms")),
        ),
        [],
    )
    assert_rows_equal(
        process_and_read(call("00:02:00", 100), call("00:20:00", 20)),
        [(naive_utc("00:00:00"), 101)],
    )
    feed.forget_last_commit()
    assert_rows_equal(
        process_and_read(
            call("00:03:00", 1000),
            call("00:12:00", 5),
            call(None, 7),
            call("00:50:00", 0),
        ),
        [
            (naive_utc("00:00:00"), 101),
            (naive_utc("00:10:00"), 15),
            (naive_utc("00:20:00"), 20),
        ],
    )


@pytest.mark.parametrize(
    "launches", [(NO_BROADCAST_CONF, NO_BROADCAST_CONF, {}), ({}, NO_BROADCAST_CONF)]
)
def test_lookup_can_cross_broadcast_threshold_between_restarts(
    spark, feed, tmp_path, launches
):
    duplicate_subscribers = write_lookup_table(
        tmp_path / "twice.json", [{"SubscriberNumber": "A"}] * 2
    )
    store = DocumentStore(feed.output)
    for hour, conf in enumerate(launches):
        unmatched_call = message(record(f"0{hour}:02:00", caller=None, duration=5))
        feed.deliver(
            call(f"0{hour}:01:00", 7), unmatched_call, call(f"0{hour + 1}:00:00", 0)
        )
        with settings(spark, conf):
            run_warm(
                spark, feed.consumer, duplicate_subscribers, store
            ).awaitTermination()
        feed.forget_last_commit()
    assert_rows_equal(
        store.read(spark).select("subscriberid", "callduration"),
        [("A", 14), (None, 5)] * len(launches),
    )


def test_open_windows_count_duplicate_lookup_keys_without_broadcast(
    spark, feed, tmp_path
):
    duplicate_subscribers = write_lookup_table(
        tmp_path / "twice.json", [{"SubscriberNumber": "A"}] * 2
    )
    for duration_seconds in (1, 10):
        feed.deliver(call("00:01:00", duration_seconds))
        with settings(spark, NO_BROADCAST_CONF):
            run_open_windows(
                spark, feed.consumer, duplicate_subscribers, feed.output
            ).awaitTermination()
    assert_rows_equal(spark.sql("SELECT callduration FROM call_windows"), [(22,)])


def test_small_batch_of_finalized_windows_does_not_shuffle_large_lookup(spark):
    windows_df = spark.range(10).selectExpr(
        "string(id) AS subscriberid", "5L AS callduration"
    )
    duplicate_counts_df = spark.range(200_000).selectExpr(
        "string(id) AS fromnumber", "2L AS listings"
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        with delivery_per_listing(windows_df, duplicate_counts_df) as weighted_df:
            assert_rows_equal(weighted_df.select("callduration"), [(10,)] * 10)
            assert count_shuffled_rows(weighted_df) <= 20


def test_tolerates_clock_skew_and_quarantines_far_future_calls(
    spark, feed, subscribers, tmp_path
):
    store = DocumentStore(feed.output)
    quarantine_store = DocumentStore(str(tmp_path / "aside"))
    future_call = message(
        {**record(None, duration=50), "eventDate": "2020-02-01T01:00:00Z"}
    )
    first_batch = [
        call("01:00:00", 1),
        call("01:09:59.999", 4),
        call("01:10:00", 30),
        future_call,
    ]
    for batch in (
        first_batch,
        [call("01:02:00", 2), message(record("01:30:00"), "01:30:00")],
    ):
        feed.deliver(*batch)
        for query in run_warm_with_quarantine(
            spark, feed.consumer, subscribers, store, quarantine_store
        ):
            query.awaitTermination()
    assert_rows_equal(quarantine_store.read(spark).select("duration"), [(30,), (50,)])
    assert len(list(Path(feed.consumer.checkpoint).glob("list-*"))) == 1
    lines = [
        line
        for path in Path(feed.output).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    (document,) = map(json.loads, lines)
    assert list(document) == CALL_DOCUMENT_SCHEMA.names
    assert (document["windowend"], document["callduration"]) == (
        "2019-02-01T01:09:59.999Z",
        7,
    )


def test_pre_epoch_calls_are_not_dropped_as_late(spark, tmp_path):
    event_times = [
        "1969-12-31T23:59:59Z",
        "1970-01-01T00:00:00+13:00",
        "1900-01-01T00:00:00Z",
        "2019-02-01T00:00:00Z",
    ]
    data_dir = write_tables(
        tmp_path,
        cdr_feed=[
            message({**record(None), "eventDate": event_time})
            for event_time in event_times
        ],
    )
    expected_windows = [
        (naive_utc("23:50", "1969-12-31"),),
        (naive_utc("11:00", "1969-12-31"),),
        (naive_utc("00:00", "1900-01-01"),),
    ]
    for query in (finished_call_windows, guarded_call_windows, finished_call_counts):
        assert_rows_equal(
            query(spark, data_dir).select("window_from"), expected_windows
        )


@pytest.mark.parametrize(("lateness", "total"), [(None, 3), (600, 1)])
def test_late_call_updates_window_only_while_open(
    spark, feed, subscribers, lateness, total
):
    for batch in ([call("00:01:00", 1), call("09:00:00", 9)], [call("00:02:00", 2)]):
        feed.deliver(*batch)
        run_open_windows(
            spark, feed.consumer, subscribers, feed.output, lateness_seconds=lateness
        ).awaitTermination()
    result_df = spark.sql("SELECT window_from, callduration FROM call_windows")
    assert_rows_equal(
        result_df, [(naive_utc("00:00:00"), total), (naive_utc("09:00:00"), 9)]
    )
