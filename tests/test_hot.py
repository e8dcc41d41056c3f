"""Test the dashboard feed. The URL and its key are fake, and no network connection is opened."""

import json
from contextlib import nullcontext
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from celltally.operators.dashboard import parse_payloads
from celltally.sinks import receivers
from celltally.sinks.push import read_received_payloads
from celltally.sinks.receivers import PayloadSender, FolderReceiver, HttpReceiver
from celltally.streaming.hot import run_hot
from tests.builders import message, record, write_lookup_table
from tests.compare import assert_rows_equal

URL = "https://dashboard.example/rows?key=made-up"


def deliver(sender, *numbers):
    return list(
        sender.deliver(
            [
                pa.record_batch(
                    {"payload": [json.dumps([{"n": number}]) for number in numbers]}
                )
            ]
        )
    )


@pytest.fixture
def web(monkeypatch):
    """Mock HTTPSConnection to record requests and respond with the queued `statuses`, then with 200."""
    log = SimpleNamespace(connections=0, requests=[], statuses=[])

    class FakeConnection:
        def __init__(self, host, port, timeout):
            log.connections += 1

        def request(self, method, target, body, headers):
            log.requests.append(
                (method, target, json.loads(body), headers["Content-Type"])
            )

        def getresponse(self):
            return SimpleNamespace(
                status=log.statuses.pop(0) if log.statuses else 200, read=bytes
            )

        def close(self):
            pass

    monkeypatch.setattr(receivers.client, "HTTPSConnection", FakeConnection)
    return log


def test_rows_are_posted_in_batches_over_one_connection(web):
    deliver(PayloadSender(HttpReceiver(URL), rows_per_request=2), 1, 2, 3)
    assert web.connections == 1
    assert web.requests == [
        ("POST", "/rows?key=made-up", [{"n": 1}, {"n": 2}], "application/json"),
        ("POST", "/rows?key=made-up", [{"n": 3}], "application/json"),
    ]


def test_failed_request_is_retried(web):
    web.statuses = [503, 429]
    deliver(PayloadSender(HttpReceiver(URL), attempts=3, first_pause_seconds=0), 1, 2)
    assert [request[2][0]["n"] for request in web.requests] == [1, 1, 1, 2]


def test_retries_are_bounded_and_error_does_not_leak_key_or_payload(web):
    web.statuses = [500] * 9
    sender = PayloadSender(HttpReceiver(URL), attempts=3, first_pause_seconds=0)
    with pytest.raises(
        ConnectionError, match="^the receiver answered with status 500$"
    ):
        deliver(sender, 1)
    assert len(web.requests) == 3
    assert "made-up" not in repr(sender)


def test_job_fails_when_receiver_is_down_and_resumes_from_checkpoint(
    spark, feed, tmp_path
):
    class UnavailableReceiver:
        def connect(self):
            return nullcontext(self.refuse)

        def refuse(self, payload):
            raise ConnectionRefusedError("down for the test")

    towers = write_lookup_table(
        tmp_path / "towers.json", [{"towerId": "T1", "Name": "North"}]
    )
    receiver = FolderReceiver(feed.output)
    feed.deliver(message(record("00:00:01", duration=1, imei="351")))
    run_hot(spark, feed.consumer, towers, PayloadSender(receiver)).awaitTermination()
    feed.deliver(message(record("00:00:02", duration=2)), message(None))
    with pytest.raises(StreamingQueryException, match="down for the test"):
        run_hot(
            spark,
            feed.consumer,
            towers,
            PayloadSender(UnavailableReceiver(), first_pause_seconds=0),
        ).awaitTermination()
    run_hot(spark, feed.consumer, towers, PayloadSender(receiver)).awaitTermination()
    received = parse_payloads(read_received_payloads(spark, receiver)).select(
        "duration", "towername", "imei"
    )
    assert_rows_equal(received, [(1, "North", ""), (2, "North", ""), (None, None, "")])


def test_path_without_scheme_is_rejected_on_cluster(spark, feed, tmp_path, monkeypatch):
    towers = write_lookup_table(tmp_path / "towers.json", [])
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="own disk"):
        run_hot(
            spark, feed.consumer, towers, PayloadSender(FolderReceiver(feed.output))
        )
