"""Tests for reading and writing WARC archives. All pages and file corruption are synthetic."""

import io
import random
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, spark_partition_id

from celltally.llm.dictionaries import create_compressor, train_dictionary
from celltally.llm.warc import read_archives, resolve_revisits, write_archives
from celltally.llm.warc_format import (
    build_dictionary_frame,
    read_records,
    serialize_record,
)
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-05-01",
    "WARC-Target-URI": "a:b",
}
RECORD = serialize_record(FIELDS, b"hello")
compress_frame = create_compressor(b"").compress


def read_payloads_or_errors(content, limit=1 << 20):
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(content), limit)
    ]


def test_reads_plain_or_compressed_dictionary_and_ignores_other_skippable_frames():
    rng = random.Random(0)
    dictionary = train_dictionary(
        [serialize_record(FIELDS, random_text(rng, 99).encode()) for _ in range(300)]
    )
    record = create_compressor(dictionary).compress(RECORD)
    extension = b"\x50\x2a\x4d\x18\x03\0\0\0abc"
    plain_frame = (
        b"\x5d\x2a\x4d\x18" + len(dictionary).to_bytes(4, "little") + dictionary
    )
    for dictionary_frame in (plain_frame, build_dictionary_frame(dictionary)):
        assert (
            read_payloads_or_errors(dictionary_frame + record + extension + record)
            == [b"hello"] * 2
        )
    assert (
        "damaged frame" in read_payloads_or_errors(record)[0]
        and "unusable dictionary" in read_payloads_or_errors(plain_frame[:50])[0]
    )
    assert read_payloads_or_errors(b"") == []


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "not a WARC"),
        (b"Content-Length: 5", b"Content-Length: 4", "doesn't match the block"),
        (b"Content-Length: 5", b"Content-Length: five", "malformed"),
        (b"2024-05-01", b"yesterday", "malformed"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"WARC-Target-URI: a:b", b"WARC-Type: resource", "repeated"),
        (b"WARC-Target-URI: ", b"no field ", "not a field"),
        (b"hello", b"hullo", "warc-block-digest doesn't match"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "doesn't match the block"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, complaint):
    error, payload = read_payloads_or_errors(
        compress_frame(RECORD.replace(old, new)) + compress_frame(RECORD)
    )
    assert complaint in error and payload == b"hello"


def test_frame_corruption_is_isolated_to_one_record():
    valid = compress_frame(RECORD)
    for position in range(len(valid)):
        corrupted = (
            valid[:position] + bytes([valid[position] ^ 0xFF]) + valid[position + 1 :]
        )
        first, *errors, last = read_payloads_or_errors(valid + corrupted + valid)
        assert (
            first == last == b"hello"
            and errors
            and all(isinstance(error, str) for error in errors)
        )
        assert (
            position == 0
            or "damaged frame" in read_payloads_or_errors(valid + valid[:position])[1]
        )
    assert (
        "more than 1000 bytes"
        in read_payloads_or_errors(
            compress_frame(serialize_record(FIELDS, bytes(10**6))), limit=1000
        )[0]
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_and_duplicates_resolve_to_highest_page_id(
    spark, tmp_path, min_revisit_bytes
):
    rng = random.Random(1)
    folder = str(tmp_path / "web archives")
    rows = [
        (
            i,
            f"https://x.example/{i}",
            "same" * (i % 2 + 1) if i % 3 == 0 else random_text(rng, 300),
        )
        for i in range(900)
    ]
    rows += [
        (-1, None, None),
        (-2, "a b\r\nWARC-Type: x", ""),
        (-3, "\u00e9", "\r\n\r\n\U0001f600" * 600_000),
    ]
    rows += [rows[1], rows[3], (None, "", "samesame")]
    pages = table(spark, PAGES_SCHEMA, rows).withColumns(
        {name: lit(0) for name in ("payload", "content", "copies")}
    )
    assert write_archives(pages.repartition(3), folder, min_revisit_bytes) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        original_id = max_id if len(payload) >= min_revisit_bytes else page_id
        type_and_payload = (
            ("response", payload) if original_id == page_id else ("revisit", b"")
        )
        expected.append(
            (
                page_id,
                *type_and_payload,
                original_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
            )
        )
    records = resolve_revisits(read_archives(spark, folder))
    page_id_expr, original_id_expr = (
        f"bigint({prefix}fields['page-id'])" for prefix in ("", "original.")
    )
    metadata_cols = ("original.payload_bytes", "original.payload_digest")
    assert_rows_equal(
        records.selectExpr(
            page_id_expr, "record_type", "payload", original_id_expr, *metadata_cols
        ),
        expected,
    )
    assert all(
        path.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"
        for path in tmp_path.rglob("*.warc.zst")
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, folder)


def test_corrupt_file_fails_job_only_in_strict_mode(spark, tmp_path):
    frame_without_size = zstandard.ZstdCompressor(write_content_size=False).compress(
        RECORD
    )
    (tmp_path / "a.warc.zst").write_bytes(
        frame_without_size + b"junk" + compress_frame(RECORD)
    )
    with pytest.raises(
        PythonException, match=f"byte {len(frame_without_size)}: damaged frame"
    ):
        read_archives(spark, str(tmp_path)).collect()
    records = read_archives(spark, str(tmp_path), strict=False).selectExpr(
        "payload", "error IS NULL"
    )
    assert_rows_equal(records, [(b"hello", True), (None, False), (b"hello", True)])


def test_large_file_is_split_evenly_across_partitions(spark, tmp_path):
    rng = random.Random(2)
    write_archives(
        table(
            spark, PAGES_SCHEMA, [(i, "a:b", random_text(rng, 200)) for i in range(800)]
        ).coalesce(1),
        str(tmp_path),
    )
    (archive,) = tmp_path.glob("*.warc.zst")
    records = read_archives(
        spark, str(tmp_path), split_bytes=archive.stat().st_size // 8
    )
    assert_rows_equal(
        records.drop("fields"),
        rows_of(read_archives(spark, str(tmp_path)).drop("fields")),
    )
    partition_sizes = [
        count for _, count in rows_of(records.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 250


def test_split_read_matches_sequential_read_with_nested_and_corrupt_frames(
    spark, tmp_path
):
    rng = random.Random(3)

    def make_random_frame(size):
        return compress_frame(serialize_record(FIELDS, rng.randbytes(size)))

    frames = [make_random_frame(2_000) for _ in range(40)]
    nested = compress_frame(serialize_record(FIELDS, b"".join(frames)))
    # Use a single uncompressed block so that the nested archive's frames appear verbatim in the file.
    block = serialize_record(FIELDS, b"".join(frames))
    raw_frame = (
        b"\x28\xb5\x2f\xfd\x00\x38"
        + (len(block) << 3 | 1).to_bytes(3, "little")
        + block
    )
    oversized = b"\x50\x2a\x4d\x18\xff\xff\xff\x7f"
    parts = [
        b"junk",
        *frames[:9],
        raw_frame,
        make_random_frame(500)[:-99],
        *frames[9:30],
        oversized,
        nested,
        make_random_frame(70_000),
        b"end",
    ]
    (tmp_path / "a.warc.zst").write_bytes(content := b"".join(parts))
    (tmp_path / "b.warc.zst").write_bytes(
        b"\x5d\x2a\x4d\x18\xff\xff\xff\x7f" + b"".join(frames)
    )
    expected = [
        (record.offset, record.payload, record.error)
        for record in read_records(io.BytesIO(content), 1 << 30)
    ]
    assert sum(payload is not None for _, payload, _ in expected) == 33
    records = read_archives(spark, str(tmp_path), strict=False, split_bytes=25_000)
    dictionary_error_row = (0, None, "unusable dictionary: it is too large")
    assert_rows_equal(
        records.select("offset", "payload", "error"), [*expected, dictionary_error_row]
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path)) == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).count() == 0
