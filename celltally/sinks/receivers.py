"""Receivers for pushed payloads, and the sender that runs on the executors."""

import sys
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from http import client
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Send = Callable[[str], None]


class Receiver(Protocol):
    """A destination for JSON payloads. Implementations must be picklable and tolerate duplicate payloads."""

    def connect(self) -> AbstractContextManager[Send]:
        """Open a connection for one task and yield a function that sends a payload or raises `OSError`."""


@dataclass(frozen=True)
class HttpReceiver:
    """POSTs payloads over one keep-alive connection per task. The URL may contain an API key, so it is never shown."""

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    @contextmanager
    def connect(self) -> Iterator[Send]:
        url = urlsplit(self.url)
        target = (url.path or "/") + (f"?{url.query}" if url.query else "")
        headers = {"Content-Type": "application/json", **self.headers}
        connection_cls = (
            client.HTTPConnection if url.scheme == "http" else client.HTTPSConnection
        )
        connection = connection_cls(
            url.hostname, url.port, timeout=self.timeout_seconds
        )

        def send(payload: str) -> None:
            try:
                connection.request("POST", target, payload.encode(), headers)
                response = connection.getresponse()
                response.read()
            except (client.HTTPException, OSError) as error:
                # A closed connection reconnects on the next request.
                connection.close()
                raise ConnectionError(
                    f"the request failed with {type(error).__name__}"
                ) from None
            if not 200 <= response.status < 300:
                raise ConnectionError(
                    f"the receiver answered with status {response.status}"
                )

        with closing(connection):
            yield send


@dataclass(frozen=True)
class FolderReceiver:
    """Writes payloads as JSON Lines files to a directory, given as a URI or, in local mode, an absolute path."""

    folder: str

    @contextmanager
    def connect(self) -> Iterator[Send]:
        filesystem, output_dir = fs.FileSystem.from_uri(
            self.folder.removeprefix("file:")
        )
        filesystem.create_dir(output_dir)
        filename = f"{uuid.uuid4().hex}.jsonl"
        # Keep the file hidden until it is closed, so readers never see a partial line after executor loss.
        stream = filesystem.open_output_stream(
            f"{output_dir}/_{filename}", buffer_size=1 << 20
        )
        try:
            yield lambda payload: stream.write(f"{payload}\n".encode())
        finally:
            stream.close()
            filesystem.move(f"{output_dir}/_{filename}", f"{output_dir}/{filename}")


@dataclass(frozen=True)
class PayloadSender:
    """Sends payloads to a receiver as JSON arrays of up to `rows_per_request` rows.

    Failed requests are retried with exponential backoff. The task fails after `attempts` tries in total.
    """

    receiver: Receiver
    rows_per_request: int = 1
    attempts: int = 5
    first_pause_seconds: float = 0.5

    def __post_init__(self):
        if self.rows_per_request < 1 or self.attempts < 1:
            raise ValueError("rows_per_request and attempts must be at least 1")

    def deliver(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send a task's payloads over a single connection and yield the number sent per Arrow batch."""
        with self.receiver.connect() as send:
            for batch in batches:
                records = [
                    payload[1:-1] for payload in batch.column("payload").to_pylist()
                ]
                for start in range(0, len(records), self.rows_per_request):
                    self._send(
                        send,
                        f"[{','.join(records[start : start + self.rows_per_request])}]",
                    )
                yield pa.record_batch({"delivered": [len(records)]})

    def _send(self, send: Send, payload: str) -> None:
        for attempt in range(self.attempts - 1):
            try:
                send(payload)
                return
            except OSError:
                time.sleep(self.first_pause_seconds * 2**attempt)
        send(payload)
