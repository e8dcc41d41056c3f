"""Builders for small test inputs. All phone numbers, devices and sites in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from celltally.sources.archive import AVRO_FORMAT
from celltally.sources.feed import EARLIEST, Consumer, Feed
from celltally.sources.tables import TABLE_SCHEMAS

_ids = count(1)


def naive_utc(time_of_day: str, day: str = "2019-02-01") -> datetime:
    """Return a naive UTC datetime, matching the timestamps returned by `rows_of`."""
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def aware_utc(time_of_day: str, day: str = "2019-02-01") -> datetime:
    return naive_utc(time_of_day, day).replace(tzinfo=UTC)


def record(
    time_of_day: str | None,
    kind: str | None = "call",
    caller: str | None = "A",
    **fields,
) -> dict:
    """Build a raw record in the format that towers emit."""
    event_time = time_of_day and f"{naive_utc(time_of_day).isoformat()}Z"
    return {
        "towerId": "T1",
        "eventDate": event_time,
        "billingType": kind,
        "fromNumber": caller,
        **fields,
    }


def body(content: dict | bytes | None) -> bytes | None:
    return json.dumps(content).encode() if isinstance(content, dict) else content


def message(
    content: dict | bytes | None, enqueued: str = "01:00:00", **envelope
) -> dict:
    """Build a feed row."""
    row = {
        "sequencenumber": next(_ids),
        "partitionid": "0",
        "enqueuedtime": naive_utc(enqueued),
        "partitionkey": "T1",
    }
    return {**row, "body": body(content), **envelope}


def archived(
    content: dict | bytes | None,
    filepath: str = "2019/02/01/00/mobile/cdr/0/00/00.avro",
) -> dict:
    """Build an archive row."""
    row = {"sequencenumber": next(_ids), "enqueuedtimeutc": "2/1/2019 12:30:00 AM"}
    return {**row, "filepath": filepath, "body": body(content)}


def stored(
    eventdate: datetime | None,
    kind: str | None = "call",
    caller: str | None = "A",
    **fields,
) -> dict:
    """Build a history table row."""
    row = {"recordid": next(_ids), "towerid": "T1", "eventdate": eventdate}
    return {**row, "billingtype": kind, "fromnumber": caller, **fields}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        field.with_name(field.name.lower())
        for field in to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).toDF(
        *TABLE_SCHEMAS[table_name].names
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_lookup_table(path: Path, rows: Iterable[dict]) -> str:
    """Write a lookup table as pretty-printed JSON, like a manually maintained file."""
    path.write_text(
        json.dumps(list(rows), indent=2, ensure_ascii=False), encoding="utf-8"
    )
    return str(path)


def write_avro(
    spark: SparkSession,
    root: Path,
    filepath: str,
    payloads: Iterable[dict | bytes | None],
) -> None:
    """Write one Avro archive file, with the field name casing that capture services use."""
    staging_dir = root.parent / f"draft-{next(_ids)}"
    target_path = root / filepath
    df = make_dataframe(spark, "cdr_capture", map(archived, payloads)).drop("filepath")
    df.toDF("SequenceNumber", "EnqueuedTimeUtc", "Body").coalesce(1).write.format(
        AVRO_FORMAT
    ).save(str(staging_dir))
    target_path.parent.mkdir(parents=True, exist_ok=True)
    next(staging_dir.glob("part-*.avro")).rename(target_path)


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every Parquet file under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values. The keys are unset on exit; previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


class FeedHarness:
    """Streaming test harness with a writable feed, a consumer that drains it, and an output path."""

    def __init__(self, folder: Path):
        self._folder = folder
        (folder / "feed").mkdir()
        self.consumer = Consumer(
            Feed(str(folder / "feed")), str(folder / "checkpoint"), EARLIEST, drain=True
        )
        self.output = str(folder / "output")

    def deliver(self, *messages: dict) -> None:
        filename = f"{next(_ids):08d}.parquet"
        pq.write_table(make_arrow_table("cdr_feed", messages), self._folder / filename)
        (self._folder / filename).rename(self._folder / "feed" / filename)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
        for commits_dir in (self._folder / "checkpoint").glob("*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
