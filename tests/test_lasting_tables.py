"""Tests that jobs updating a table in place are idempotent and recover from crashes without data loss."""

import shutil
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest

from celltally.plans.erasure import erase_numbers, history_table, store_history
from celltally.plans.record_table import load_records
from celltally.plans.restatement import restate_usage
from celltally.plans.subscriber_list import SubscriberTable
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.archive import AvroArchive, TableArchive
from tests.builders import (
    archived,
    naive_utc,
    get_file_mtimes,
    make_dataframe,
    record,
    stored,
    aware_utc,
    write_avro,
)
from tests.compare import assert_rows_equal


@contextmanager
def crash_while_swapping(monkeypatch, partition_folder):
    """Simulate a crash after a partition's old files are deleted but before the new ones are in place."""

    def crash(*_):
        shutil.rmtree(partition_folder)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "_replace", crash)
        yield


def test_reloading_same_files_adds_no_rows(spark, tmp_path):
    original, resent = (archived(record("00:00:00", duration=1)) for _ in range(2))
    load_records(
        spark,
        TableArchive(make_dataframe(spark, "cdr_capture", [original, original])),
        str(tmp_path),
    )
    updated_archive = TableArchive(
        make_dataframe(spark, "cdr_capture", [original, resent, archived(None)])
    )
    for hours in (None, [aware_utc("00:00:00")]):
        result_df = load_records(spark, updated_archive, str(tmp_path), hours)
        assert_rows_equal(
            result_df.select("event_day", "duration"),
            [(date(2019, 2, 1), 1)] * 2 + [(None, None)],
        )
    assert (tmp_path / "event_day=2019-02-01").is_dir()


def test_late_records_are_merged_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    rows = [
        archived(record("00:10:00", caller=None, duration=1)),
        archived(record("00:20:00", duration=8)),
        archived(
            record("00:30:00", caller=None, duration=2),
            "2019/02/01/03/mobile/cdr/0/00/00.avro",
        ),
    ]
    archive = TableArchive(make_dataframe(spark, "cdr_capture", rows))
    restate_usage(spark, archive, str(tmp_path), [aware_utc("00:00:00")])
    with crash_while_swapping(monkeypatch, tmp_path / "event_day=2019-02-01"):
        restate_usage(spark, archive, str(tmp_path))
    expected = [
        (naive_utc("00:00:00"), None, "call", 2, 1, 3, 0),
        (naive_utc("00:00:00"), "A", "call", 1, 0, 8, 0),
    ]
    assert_rows_equal(restate_usage(spark, archive, str(tmp_path)), expected)
    mtimes = get_file_mtimes(tmp_path)
    assert_rows_equal(restate_usage(spark, archive, str(tmp_path)), expected)
    assert get_file_mtimes(tmp_path) == mtimes


@pytest.mark.parametrize(
    ("job", "total"), [(restate_usage, "total_duration"), (load_records, "duration")]
)
def test_late_files_are_loaded_once_and_processed_files_are_skipped(
    spark, tmp_path, job, total
):
    root = tmp_path / "archive"
    table_path = str(tmp_path / "table")
    paths = [f"2019/02/01/00/mobile/cdr/0/{minute}/00.avro" for minute in ("00", "30")]
    write_avro(spark, root, paths[0], [record("00:10:00", duration=1)])
    job(spark, AvroArchive(spark, str(root)), table_path)
    # Corrupt the processed file so that any attempt to read it again fails.
    (root / paths[0]).write_bytes(bytes((root / paths[0]).stat().st_size))
    write_avro(spark, root, paths[1], [record("00:40:00", duration=10)])
    for _ in range(2):
        assert_rows_equal(
            job(spark, AvroArchive(spark, str(root)), table_path).groupBy().sum(total),
            [(11,)],
        )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merge_applies_latest_change_regardless_of_arrival_order(
    spark, tmp_path, order
):
    def make_change(change_id, number, time, change_type, plan=None):
        row = {
            "changeid": change_id,
            "subscribernumber": number,
            "changedat": naive_utc(time),
        }
        return {**row, "changetype": change_type, "dataplan": plan}

    batches = [
        [
            (9, "A", "01:00", "upsert", "old"),
            (2, "B", "01:00", "upsert", "x"),
            (5, "N", "01:00", "delete"),
        ],
        [
            (1, "A", "02:00", "delete"),
            (3, "B", "01:00", "upsert"),
            (4, "N", "03:00", "upsert", "new"),
        ],
    ]
    columns = ("subscribernumber", "subscribername", "dataplan")
    snapshot = [
        ("A", "Al", "a"),
        ("B", "Bo", "b"),
        ("C", "Ann", None),
        ("C", None, "c"),
        ("C", "Cy", "c"),
        (None, "X"),
    ]
    table = SubscriberTable(spark, str(tmp_path))
    for batch_index in order:
        table.start_from(
            make_dataframe(
                spark, "subscribers", (dict(zip(columns, row)) for row in snapshot)
            )
        )
        changes = [*batches[batch_index], (7, None, "01:00", "upsert")]
        table.merge(
            make_dataframe(
                spark, "subscriber_changes", (make_change(*row) for row in changes)
            )
        )
    expected = [
        ("B", None, None, naive_utc("01:00")),
        ("C", "Cy", "c", None),
        ("N", None, "new", naive_utc("03:00")),
    ]
    assert_rows_equal(table.read(), expected)


def test_erasure_purges_numbers_and_preserves_other_data(spark, tmp_path, monkeypatch):
    history = [
        stored(naive_utc("00:00", "2019-01-01"), caller="gone", tonumber="A"),
        stored(naive_utc("00:00", "2019-01-02"), tonumber="gone"),
        stored(naive_utc("00:00", "2019-01-02"), tonumber="B"),
        stored(naive_utc("00:00", "2019-01-03"), tonumber="B"),
        stored(None, caller="gone"),
        stored(None, caller=None, tonumber="gone"),
    ]
    table_path = str(tmp_path)
    numbers_df = spark.sql("SELECT 'gone' AS number")
    store_history(make_dataframe(spark, "cdr_history", history), table_path)
    unaffected_mtimes = get_file_mtimes(tmp_path / "event_day=2019-01-03")
    with crash_while_swapping(monkeypatch, tmp_path / "event_day=2019-01-02"):
        erase_numbers(numbers_df, table_path)
    erase_numbers(numbers_df, table_path)
    remaining_df = (
        history_table(spark, table_path).read().select("fromnumber", "tonumber")
    )
    assert_rows_equal(remaining_df, [("A", None), ("A", "B"), ("A", "B"), (None, None)])
    assert not any(
        "gone" in str(pq.ParquetFile(path).read().to_pylist())
        for path in tmp_path.rglob("*.parquet")
    )
    assert get_file_mtimes(tmp_path / "event_day=2019-01-03") == unaffected_mtimes

    mtimes = get_file_mtimes(tmp_path)
    assert_rows_equal(
        erase_numbers(numbers_df, table_path).select("rows_deleted", "numbers_blanked"),
        [(0, 0)] * 3,
    )
    assert get_file_mtimes(tmp_path) == mtimes
