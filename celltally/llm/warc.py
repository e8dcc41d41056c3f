"""Read and write folders of Zstandard web archives (`.warc.zst`)."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from celltally.llm.dictionaries import create_compressor, train_dictionary
from celltally.llm.runtime import (
    SLICE_BYTES,
    Batches,
    iter_byte_slices,
    create_shared,
    map_partitions,
    resolve_empty_output_folder,
    open_shared,
    workspace,
)
from celltally.llm.warc_format import (
    InvalidArchive,
    Record,
    base32_sha1,
    build_dictionary_frame,
    read_records,
    serialize_record,
)
from celltally.llm.warc_splits import split_archives

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_RECORD_BYTES = 1 << 30
# Finding split boundaries requires an extra pass, so files of the standard size (1 GB) are not split.
SPLIT_BYTES = 1 << 30

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    folder: str,
    include_payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the `.warc.zst` files under a folder, one row per record. Files are streamed and can be any size.

    `path` and `offset` locate the record's frame, and `fields` maps lowercase header names to values. `payload_bytes`
    and `payload_digest` (base32 SHA-1) are computed from the record's own payload; see `resolve_revisits`. If
    `include_payloads` is false, the `payload` column is null. Large files are read by multiple tasks in splits of
    about `split_bytes`, which does not affect the result.

    A corrupt frame, an invalid record or a record over `max_record_bytes` fails the job. If `strict` is false, it
    instead produces a row with only `path`, `offset` and `error`, and the rest of the file is still read. Empty files
    and folders produce no rows.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    splits_df = split_archives(
        files_df.select("path", "length"), split_bytes, max_record_bytes
    )

    def read_splits(batches: Batches) -> Batches:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shared(path := split["path"]) as file:
                records = read_records(
                    file, max_record_bytes, split["start"], split["end"]
                )
                while record_batch := _take_batch_by_size(
                    records, lambda record: len(record.payload or b"") + 1024
                ):
                    yield pa.RecordBatch.from_pylist(
                        [
                            _record_to_row(path, record, include_payloads, strict)
                            for record in record_batch
                        ],
                        _RECORD_SCHEMA,
                    )

    return map_partitions(
        splits_df, read_splits, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct with the `fields`, `payload_bytes` and `payload_digest` of the original response.

    Revisits resolve to the record they refer to, or to null if it is missing. All other records resolve to
    themselves. `records` is scanned three times.
    """
    original = struct("fields", "payload_bytes", "payload_digest").alias("original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = records.where(~is_revisit).drop("original")
    revisits_df = records.where(is_revisit).drop("original")
    targets_df = non_revisits_df.select(
        col("record_id").alias("target"), original
    ).dropDuplicates(["target"])
    # The second join key stops Spark from reusing the targets' partitioning, which would prevent skew join splitting.
    join_condition = (col("refers_to") == col("target")) & (
        F.hash("refers_to") == F.hash("target")
    )
    return non_revisits_df.select("*", original).union(
        revisits_df.join(targets_df, join_condition, "left").drop("target")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id, and any
    duplicates of that row, are written as responses and the rest as revisits. Null `html` becomes an empty payload,
    a null or empty `url` becomes `about:blank`, and whitespace in URLs is percent-encoded. Null ids sort lowest and
    are omitted from the header. Pages are never truncated. Other columns are ignored, and empty input produces no
    records.
    """
    spark = pages.sparkSession
    folder = resolve_empty_output_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with workspace(spark) as staging:
        duplicates_df = staging.write(
            hashed_df.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
            .where("copies > 1")
        )
        joined_df = hashed_df.join(duplicates_df, "content", "left").select(
            "page_id", "url", "payload", "response_id"
        )
        files_df = map_partitions(
            joined_df,
            partial(_write_file, folder=folder, date=date),
            "file string, records long",
        )
        files_df.write.json(f"{folder}/manifest")
    manifest_df = spark.read.json(f"{folder}/manifest", files_df.schema)
    return manifest_df.agg(F.sum("records")).first()[0] or 0


def _record_to_row(
    path: str, record: Record, include_payloads: bool, strict: bool
) -> dict:
    location = {"path": path, "offset": record.offset}
    if record.error is not None:
        if strict:
            raise InvalidArchive(f"{path}, byte {record.offset}: {record.error}")
        return {**location, "error": record.error}
    return {
        **location,
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "refers_to": record.fields.get("warc-refers-to"),
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "payload_bytes": len(record.payload),
        "payload_digest": base32_sha1(record.payload),
        "payload": record.payload if include_payloads else None,
    }


def _take_batch_by_size(items: Iterator, get_size) -> list:
    """Take items from the iterator until their total size reaches SLICE_BYTES."""
    batch, total_bytes = [], 0
    for item in items:
        batch.append(item)
        if (total_bytes := total_bytes + get_size(item)) >= SLICE_BYTES:
            break
    return batch


def _write_file(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Batches:
    """Write one partition to an archive, using a dictionary trained on its first batch of records."""
    pages = (
        page
        for batch in batches
        for row_slice in iter_byte_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    records = (_serialize_page_record(**page, date=date) for page in pages)
    if not (first_batch := _take_batch_by_size(records, len)):
        return
    dictionary = train_dictionary(first_batch)
    compress = create_compressor(dictionary).compress
    record_count = 0
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    with create_shared(f"{folder}/{file_name}") as file:
        if dictionary:
            file.write(build_dictionary_frame(dictionary))
        for record in chain(first_batch, records):
            file.write(compress(record))
            record_count += 1
    yield pa.record_batch({"file": [file_name], "records": [record_count]})


def _serialize_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    date: str,
) -> bytes:
    digest = base32_sha1(payload)

    def build_record_id(source_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{source_page_id}/{digest}').urn}>"

    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(response_id),
        }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )
