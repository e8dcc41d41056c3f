"""The live message feed and its consumers."""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from celltally.functions.times import parse_instant
from celltally.operators.decode import decode_records, estimate_decode_partitions
from celltally.operators.layout import conform_to_schema
from celltally.schemas import MESSAGE_SCHEMA
from celltally.session import configure
from celltally.sources.tables import read_table
from celltally.storage import Storage, create_work_folder

EARLIEST, LATEST = "earliest", "latest"

# EARLIEST, LATEST, an enqueue time (datetime or ISO string), or a lookback from the launch time.
StartPosition = str | datetime | timedelta

KAFKA_COLUMNS = {
    "sequencenumber": "offset",
    "partitionid": "partition",
    "enqueuedtime": "timestamp",
    "partitionkey": "key",
    "body": "value",
}


@dataclass(frozen=True)
class Feed:
    """A streaming message source: files arriving under `path`, or any broker with a Spark connector.

    `columns` maps message columns to connector columns where their names differ. `decoders` repartitions each
    micro-batch across that many tasks, for sources with fewer partitions than the cluster has cores.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    decoders: int | None = None

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str, **options: str) -> "Feed":
        """Create a feed for a Kafka topic. The Spark Kafka connector must be on the classpath."""
        kafka_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            **options,
        }
        return cls(format="kafka", options=kafka_options, columns=KAFKA_COLUMNS)

    def reader_options(self, since: datetime | None) -> dict[str, str]:
        """Return the source options, adding a starting position for Kafka so the broker skips older messages."""
        if self.format != "kafka":
            return dict(self.options)
        if since is None:
            return {"startingOffsets": EARLIEST, **self.options}
        since_ms = int(since.timestamp() * 1000)
        return {
            "startingTimestamp": str(since_ms),
            "startingOffsetsByTimestampStrategy": LATEST,
            **self.options,
        }

    def as_messages(self, df: DataFrame) -> DataFrame:
        """Conform source rows to the message schema."""
        return conform_to_schema(
            df,
            MESSAGE_SCHEMA,
            {target: col(source) for target, source in self.columns.items()},
        )

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Return a stream of messages enqueued at or after `since` (default: all messages)."""
        reader = (
            configure(spark)
            .readStream.format(self.format)
            .options(**self.reader_options(since))
        )
        is_file_source = self.path or "path" in self.options
        messages_df = self.as_messages(
            (reader.schema(MESSAGE_SCHEMA) if is_file_source else reader).load(
                self.path
            )
        )
        if since is not None:
            messages_df = messages_df.filter(col("enqueuedtime") >= lit(since))
        return messages_df.repartition(self.decoders) if self.decoders else messages_df


@dataclass(frozen=True)
class Consumer:
    """Reads a feed for one job and tracks its offsets in the `checkpoint` directory.

    The start position applies only to the first launch. With `drain`, the job stops after processing all available
    data; otherwise it triggers a micro-batch every `interval`.
    """

    feed: Feed
    checkpoint: str
    start: StartPosition = LATEST
    launched_at: datetime | str | None = None
    drain: bool = False
    interval: str = "1 second"

    def messages(self, spark: SparkSession) -> DataFrame:
        """Return this consumer's message stream."""
        since = self._first_launch(spark)["since"]
        return self.feed.read(spark, since and parse_instant(since))

    def identity(self, spark: SparkSession) -> str:
        """Return an ID with the same lifetime as the checkpoint, and therefore as its batch IDs."""
        return self._first_launch(spark)["identity"]

    def records(
        self,
        spark: SparkSession,
        fields: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stream of decoded records; see `decode_records`."""
        return decode_records(self.messages(spark), fields, keep)

    def run(
        self, writer: DataStreamWriter, output_name: str = "main"
    ) -> StreamingQuery:
        """Start a query or resume it from its checkpoint. Each query in a job needs its own `output_name`."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", f"{self.checkpoint}/{output_name}")
            .trigger(**trigger)
            .start()
        )

    def _first_launch(self, spark: SparkSession) -> dict:
        storage = Storage(spark)
        path = f"{self.checkpoint}/start.json"
        if not storage.exists(path):
            since = self._first_enqueue_time()
            storage.write_json(
                path,
                {
                    "since": since and since.isoformat(),
                    "identity": secrets.token_hex(6),
                },
            )
        return storage.read_json(path)

    def _first_enqueue_time(self) -> datetime | None:
        launch_time = parse_instant(self.launched_at or datetime.now(UTC))
        if self.start == EARLIEST:
            return None
        if self.start == LATEST:
            return launch_time
        return (
            launch_time - self.start
            if isinstance(self.start, timedelta)
            else parse_instant(self.start)
        )


def load_stored_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Create a feed backed by a data directory's `cdr_feed` table."""
    # Using a glob lets the path match either a single file or a directory.
    return Feed(
        f"{data_dir}/{{cdr_feed.parquet}}",
        decoders=estimate_decode_partitions(read_table(spark, data_dir, "cdr_feed")),
    )


def replay(spark: SparkSession, data_dir: str, job_name: str) -> tuple[Consumer, str]:
    """Return a new consumer that replays the entire stored feed and then stops, along with an output directory."""
    work_dir = create_work_folder(spark, job_name)
    return (
        Consumer(
            load_stored_feed(spark, data_dir),
            f"{work_dir}/checkpoint",
            EARLIEST,
            drain=True,
        ),
        f"{work_dir}/output",
    )
