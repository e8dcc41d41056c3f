"""Test when stateful streaming jobs emit output and what state they retain."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.documents import DocumentStore
from celltally.sinks.keyed import KeyedTable
from celltally.streaming import sessions
from celltally.streaming.allowance import run_allowance_alerts
from celltally.streaming.returned_calls import run_returned_calls
from celltally.streaming.sessions import run_sessions
from celltally.streaming.silence import run_tower_silence
from tests.builders import naive_utc, body, message, record
from tests.compare import assert_rows_equal


def data(event_time, enqueued=None, caller="A", **fields):
    return message(record(event_time, "data", caller, **fields), enqueued or event_time)


def test_allowance_alert_is_emitted_in_batch_that_reaches_threshold(spark, feed):
    def run_batch(*messages):
        feed.deliver(*messages)
        run_allowance_alerts(
            spark, feed.consumer, feed.output, allowance=100
        ).awaitTermination()
        return MicroBatchLog(spark, feed.output).read().drop("fromnumber")

    today = date(2019, 2, 1)
    half_allowance_alert = (date(2019, 2, 1), 50, naive_utc("00:02"))
    assert_rows_equal(
        run_batch(data("00:01", bytes=49), data("00:02", bytes=1)),
        [half_allowance_alert],
    )
    next_day_message = {
        **data("00:00", bytes=49),
        "enqueuedtime": naive_utc("00:00", "2019-02-02"),
    }
    alerts = run_batch(
        data("00:02", bytes=29),
        data("00:03", bytes=21),
        data("00:04", bytes=500),
        next_day_message,
    )
    assert_rows_equal(
        alerts,
        [
            half_allowance_alert,
            (today, 80, naive_utc("00:03")),
            (today, 100, naive_utc("00:03")),
        ],
    )


def test_late_record_merges_sessions_and_closed_session_is_evicted(spark, feed):
    def run_batch(*messages):
        feed.deliver(*messages)
        run_sessions(spark, feed.consumer, feed.output).awaitTermination()
        return MicroBatchLog(spark, feed.output).read()

    assert_rows_equal(
        run_batch(
            data("00:00", uri="a", bytes=1), data("00:15:00.0005", uri="b", bytes=-1)
        ),
        [],
    )
    just_before_timeout = data("00:35:00.000499", caller="B")
    assert_rows_equal(
        run_batch(
            data("00:10", enqueued="00:16", uri="a", bytes=2), just_before_timeout
        ),
        [],
    )
    assert_rows_equal(
        run_batch(data("00:35:00.0005", caller="B")),
        [("A", naive_utc("00:00"), naive_utc("00:15:00.0005"), 3, 2, 3)],
    )
    assert run_batch(data("00:36", caller="B")).count() == 1


def test_session_site_count_is_exact_beyond_sketch_capacity(spark, feed, monkeypatch):
    monkeypatch.setattr(sessions, "SKETCH_BITS", 5)
    visits = [
        ("00:00", range(500)),
        ("00:05", range(300, 777)),
        ("01:00", range(31)),
        ("02:00", range(90)),
    ]
    for batch in (visits[:1], [*visits[1:], ("05:00", [0])]):
        feed.deliver(
            *(
                data(event_time, uri="x" * site)
                for event_time, sites in batch
                for site in sites
            )
        )
        run_sessions(spark, feed.consumer, feed.output).awaitTermination()
    assert_rows_equal(
        MicroBatchLog(spark, feed.output).read().select("records", "sites"),
        [(977, 777), (31, 31), (90, 90)],
    )


@pytest.mark.parametrize("job", [run_sessions, run_allowance_alerts])
def test_small_batch_updates_only_affected_state_rows(spark, feed, tmp_path, job):
    def run_and_count_state_updates(num_callers):
        feed.deliver(
            *(
                data("00:00", caller=f"n{number}", uri="x", bytes=1)
                for number in range(num_callers)
            )
        )
        query = job(spark, feed.consumer, feed.output)
        query.awaitTermination()
        return sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )

    assert run_and_count_state_updates(20_000) == 20_000
    assert run_and_count_state_updates(10) == 10
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("checkpoint/**/*.parquet")
        )
        <= 20_010
    )


def test_calls_are_deduplicated_before_stateful_operator(spark, feed):
    missed_call = message(record("00:00", toNumber="B", duration=0), "00:00")
    escaped_key_body = body(
        record("00:01", caller="B", toNumber="A", duration=5)
    ).replace(b"duration", b"\\u0064uration")
    feed.deliver(*[missed_call] * 5_000, message(escaped_key_body, "00:01"))
    query = run_returned_calls(spark, feed.consumer, DocumentStore(feed.output))
    query.awaitTermination()
    assert_rows_equal(
        DocumentStore(feed.output).read(spark),
        [("A", "B", naive_utc("00:00"), naive_utc("00:01"))],
    )
    states = [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]
    assert (
        sum(state.customMetrics.get("numDroppedDuplicateRows", 0) for state in states)
        < 10
    )


def test_tower_silence_is_reported_while_open_and_closed_when_traffic_resumes(
    spark, feed
):
    def run_batch(**last_seen):
        feed.deliver(
            *(
                message(None, enqueued_time, partitionkey=tower)
                for tower, enqueued_time in last_seen.items()
            )
        )
        run_tower_silence(spark, feed.consumer, feed.output).awaitTermination()
        return KeyedTable(spark, feed.output).read()

    assert_rows_equal(run_batch(T1="00:00", T2="00:10"), [])
    assert_rows_equal(
        run_batch(T2="00:10:00.000001"), [("T1", naive_utc("00:00"), None)]
    )
    assert_rows_equal(
        run_batch(T1="00:15"), [("T1", naive_utc("00:00"), naive_utc("00:15"))]
    )
