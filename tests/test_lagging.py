"""Test lagging broker partitions, where enqueue order is guaranteed only within a partition."""

from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from celltally.schemas import STORED_RECORD_SCHEMA
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.documents import DocumentStore
from celltally.streaming.allowance import run_allowance_alerts
from celltally.streaming.lagging import (
    read_message_status_counts,
    run_aligned_feed,
    run_complete_counts,
)
from celltally.streaming.resends import run_drop_resends
from celltally.streaming.returned_calls import returned_call_pairs, run_returned_calls
from celltally.streaming.sessions import run_sessions
from celltally.streaming.sms_bursts import run_sms_bursts
from celltally.streaming.tower_load import run_sliding_load, run_tower_callers
from celltally.streaming.warm import run_usage_summary
from tests.builders import naive_utc, make_dataframe, message, record
from tests.compare import assert_rows_equal, rows_of

PARTITIONS = ["0", "1", "10"]


@pytest.fixture(scope="module")
def lagging_deliveries(odd_dir):
    """Split the edge-case feed into four micro-batches, with partition 1 lagging by 90 minutes."""
    messages = pq.read_table(f"{odd_dir}/cdr_feed.parquet").to_pylist()
    messages.sort(
        key=lambda row: row["enqueuedtime"]
        + timedelta(minutes=90 * (row["partitionid"] == "1"))
    )
    batch_size = len(messages) // 4 + 1
    return [
        messages[start : start + batch_size]
        for start in range(0, len(messages), batch_size)
    ]


@pytest.mark.parametrize(
    "job",
    [
        run_usage_summary,
        run_sliding_load,
        run_sms_bursts,
        run_returned_calls,
        run_sessions,
    ],
)
def test_message_behind_watermark_is_routed_to_late_data_store(
    spark, feed, tmp_path, job
):
    store = DocumentStore(feed.output)
    late_store = DocumentStore(str(tmp_path / "stragglers"), "parquet")
    job_args = {
        run_usage_summary: [make_dataframe(spark, "offers"), store],
        run_sessions: [feed.output],
    }.get(job, [store])
    record_specs = [("call", 0), ("call", 1), ("sms", 0), ("data", 0)]
    for event_times in (["00:01", "01:00"], ["00:02", "00:55", "02:00"]):
        feed.deliver(
            *(
                message(record(ts, billing_type, toNumber="B", duration=duration), ts)
                for ts in event_times
                for billing_type, duration in record_specs
            )
        )
        job(spark, feed.consumer, *job_args, stragglers=late_store).awaitTermination()
    assert_rows_equal(
        late_store.read(spark).select("eventdate", "watermark"),
        [(naive_utc("00:02"), naive_utc("00:50"))] * len(record_specs),
    )
    if job is run_usage_summary:
        sms_counts = (
            store.read(spark)
            .filter("billingtype = 'sms'")
            .select("window_from", "smscount")
        )
        assert_rows_equal(
            sms_counts,
            [
                (naive_utc(window_start), 1)
                for window_start in ("00:00", "00:50", "01:00")
            ],
        )
        with pytest.raises(ValueError, match="another layout"):
            job(spark, feed.consumer, *job_args)


def test_window_waits_for_slowest_partition_and_all_messages_are_counted(spark, feed):
    def run_batch(*arrivals):
        feed.deliver(
            *(
                message(record(event_time), enqueued_time, partitionid=partition)
                for partition, event_time, enqueued_time in arrivals
            )
        )
        run_complete_counts(
            spark, feed.consumer, ["0", "1"], feed.output
        ).awaitTermination()
        return read_message_status_counts(spark, feed.output).drop("towerid")

    window_start = naive_utc("00:00")
    later_row = ("open", naive_utc("05:00"), 1, None)
    undated_row = ("undated", None, 1, None)
    assert_rows_equal(
        run_batch(("0", "00:01", "00:02"), ("0", "05:00", "05:00")),
        [("open", window_start, 1, None), later_row],
    )
    assert_rows_equal(
        run_batch(("1", "00:09", "00:19:59.999999")),
        [("open", window_start, 2, None), later_row],
    )
    feed.forget_last_commit()
    expected = [("finished", window_start, 2, 3), later_row, undated_row]
    assert_rows_equal(
        run_batch(("1", "00:09", "00:20"), ("1", None, "00:20")),
        [*expected, ("late", window_start, 1, None)],
    )
    assert_rows_equal(
        run_batch(("not awaited", "00:01", "00:02")),
        [*expected, ("late", window_start, 2, None)],
    )


@pytest.mark.parametrize("job", [run_allowance_alerts, run_tower_callers])
def test_batch_two_days_late_updates_totals_for_its_day(spark, feed, job):
    for day, num_bytes in (("01", 110_000), ("03", 1), ("04", 1), ("01", 110_000)):
        data_message = message(record("00:00:00", "data", bytes=num_bytes))
        feed.deliver(
            {**data_message, "enqueuedtime": naive_utc("12:00", f"2019-02-{day}")}
        )
        job(spark, feed.consumer, feed.output).awaitTermination()
    if job is run_tower_callers:
        assert_rows_equal(
            spark.table("tower_callers").selectExpr("day(hour_start)", "event_count"),
            [(1, 2), (3, 1), (4, 1)],
        )
    else:
        alerts = (
            MicroBatchLog(spark, feed.output)
            .read()
            .select("usage_day", "level_percent")
        )
        assert_rows_equal(
            alerts, [(date(2019, 2, 1), level) for level in (50, 80, 100)]
        )
