"""Tests for streaming jobs that are queried or reconfigured while running."""

from contextlib import contextmanager
from dataclasses import replace

import pytest

from celltally.operators.skew import BROADCAST_LIMIT_SETTING
from celltally.sinks.documents import DocumentStore
from celltally.sinks.keyed import KeyedTable
from celltally.streaming.live import run_enrichment, run_event_view, run_tower_traffic
from celltally.streaming.plan_traffic import publish_plans, run_plan_traffic
from tests.builders import make_dataframe, message, record, settings, write_lookup_table
from tests.compare import assert_rows_equal


@pytest.fixture
def towers(tmp_path):
    return write_lookup_table(
        tmp_path / "towers.json",
        [{"towerId": tower, "Name": "North"} for tower in ("T1", "T2")],
    )


@contextmanager
def running(feed, start):
    """Start a streaming query and yield a function that sends messages and waits until they are processed."""
    query = start(replace(feed.consumer, drain=False))

    def send(*messages):
        feed.deliver(*messages)
        query.processAllAvailable()

    try:
        yield send
    finally:
        query.stop()


def data(num_bytes, **fields):
    return message(record("00:00:00", "data", bytes=num_bytes, **fields))


def test_tower_totals_are_queryable_while_streaming(spark, feed, towers):
    with running(
        feed, lambda consumer: run_tower_traffic(spark, consumer, towers, feed.output)
    ) as send:
        assert_rows_equal(spark.table("tower_traffic"), [])
        send(data(2**31 - 1))
        assert_rows_equal(spark.table("tower_traffic"), [(2**31 - 1, 1, "North")])
        send(data(1, towerId="T2"), message(None))
        assert_rows_equal(
            spark.table("tower_traffic"), [(2**31, 2, "North"), (None, 1, None)]
        )


def test_events_are_queryable_while_streaming(spark, feed, towers):
    sql = "SELECT bytes, Name FROM live_events"
    with running(
        feed, lambda consumer: run_event_view(spark, consumer, towers, feed.output)
    ) as send:
        assert_rows_equal(spark.sql(sql), [])
        send(data(1))
        assert_rows_equal(spark.sql(sql), [(1, "North")])
        send(data(2, towerId="t1"))
        assert_rows_equal(spark.sql(sql), [(1, "North"), (2, None)])


def test_subscriber_lookup_update_applies_from_next_batch(spark, feed, tmp_path):
    plans_path = str(tmp_path / "plans")

    def publish(*plan_names):
        rows = [{"subscribernumber": "A", "dataplan": name} for name in plan_names]
        publish_plans(make_dataframe(spark, "subscribers", rows), plans_path)

    publish("plus", "basic")
    with running(
        feed,
        lambda consumer: run_plan_traffic(spark, consumer, plans_path, feed.output),
    ) as send:
        send(data(1), data(2))
        publish("family")
        send(data(4), message(None))
    feed.forget_last_commit()
    publish("prepay")
    run_plan_traffic(spark, feed.consumer, plans_path, feed.output).awaitTermination()
    assert_rows_equal(
        KeyedTable(spark, feed.output).read(),
        [(1, "basic", 2, 3), (2, "family", 1, 4), (2, None, 1, None)],
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_enrichment_emits_one_row_per_combination_of_matches(
    spark, feed, towers, tmp_path, broadcast_limit
):
    write_lookup_table(
        tmp_path / "subscribers.json",
        [{"subscribernumber": "A", "dataplan": plan} for plan in ("a", "b")],
    )
    write_lookup_table(
        tmp_path / "websites.json",
        [{"uri": "x.example", "category": "news"}, {"category": "lost"}],
    )
    write_lookup_table(
        tmp_path / "offers.json",
        [{"uri": "x.example", "costpermb": rate} for rate in (1, 0.5)],
    )
    feed.deliver(data(1, uri="x.example"), message(None))
    store = DocumentStore(feed.output)
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        run_enrichment(spark, feed.consumer, str(tmp_path), store).awaitTermination()
    matches = [("North", plan, "news", rate) for plan in "ab" for rate in (1.0, 0.5)]
    assert_rows_equal(
        store.read(spark).select("name", "dataplan", "category", "costpermb"),
        [*matches, (None,) * 4],
    )
