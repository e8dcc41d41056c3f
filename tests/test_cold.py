"""Test hourly billing and the downstream warehouse and daily tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from celltally.plans.cold import backfill, bill_hours, reprocess_hour, run_cold
from celltally.plans.daily import roll_up_days
from celltally.plans.star_schema import NUMBER_DIMENSION, StarSchema
from celltally.plans.warehouse import compute_control_totals, load_warehouse
from celltally.schemas import HOURLY_SUMMARY_SCHEMA
from celltally.sinks.hourly import hourly_table, publish_hours
from celltally.sinks.partitioned import PartitionedTable
from celltally.sources.archive import TableArchive
from celltally.storage import Storage
from tests.builders import (
    archived,
    naive_utc,
    get_file_mtimes,
    make_dataframe,
    record,
    aware_utc,
    write_avro,
    write_lookup_table,
)
from tests.compare import assert_rows_equal, rows_of


@pytest.fixture(scope="module")
def lists(spark):
    return make_dataframe(spark, "subscribers"), make_dataframe(spark, "offers")


def make_hourly_call_archive(
    spark, duration_by_hour: dict[int, int | None]
) -> TableArchive:
    """Build an archive with one call of the given duration per hour. None produces an unparseable message."""
    rows = (
        archived(
            duration and record("00:00:00", duration=duration),
            f"2019/02/01/{hour:02d}/mobile/cdr/0/00/00.avro",
        )
        for hour, duration in duration_by_hour.items()
    )
    return TableArchive(make_dataframe(spark, "cdr_capture", rows))


def test_hour_is_published_as_single_file_and_overwritten_on_rerun(spark, tmp_path):
    root = tmp_path / "archive"
    output = tmp_path / "published"
    lookup_paths = write_lookup_table(
        tmp_path / "subscribers.json", []
    ), write_lookup_table(tmp_path / "offers.json", [])

    def run(timestamp):
        df = run_cold(spark, str(root), timestamp, *lookup_paths, str(output))
        return df.select("Day", "Hour", "EventDate", "CallDuration")

    write_avro(
        spark,
        root,
        "2019/02/01/05/mobile/cdr/0/00/00.avro",
        [record("00:10:00", duration=1)],
    )
    write_avro(spark, root, "2019/02/01/06/mobile/cdr/0/00/00.avro", [None])
    assert_rows_equal(
        run("2019-02-01T18:59:59+13:00"), [(1, 5, naive_utc("00:10:00"), 1)]
    )
    write_avro(
        spark,
        root,
        "2019/02/01/05/mobile/cdr/1/30/00.avro",
        [record("05:40:00", duration=2)],
    )
    assert_rows_equal(run("2019-02-01T05:00:00Z"), [(1, 5, naive_utc("00:10:00"), 3)])
    assert_rows_equal(run("2019-02-01T06:00:00Z"), [])
    published = sorted(output.iterdir())
    assert [path.name for path in published] == [
        "2019020105_consolidated.parquet",
        "2019020106_consolidated.parquet",
    ]
    assert all(
        pq.read_schema(path).names == HOURLY_SUMMARY_SCHEMA.names for path in published
    )

    with pytest.raises(ValueError, match="no time zone"):
        run("2019-02-01T05:00:00")
    with pytest.raises(FileNotFoundError, match="2019-02-01T07"):
        run("2019-02-01T07:00:00Z")


def test_each_hour_is_written_by_separate_task(spark, lists, tmp_path, monkeypatch):
    archive = make_hourly_call_archive(spark, dict.fromkeys(range(8), 1))
    staged_paths = []
    monkeypatch.setattr(
        Storage,
        "publish",
        lambda _, staged_path, path: staged_paths.append(staged_path),
    )
    publish_hours(bill_hours(archive, *lists), str(tmp_path), archive.hours())
    assert (
        len({staged_path.rpartition("/part-")[2][:5] for staged_path in staged_paths})
        == 8
    )


def test_backfill_and_rerun_overwrite_only_target_partitions(spark, lists, tmp_path):
    table = str(tmp_path)
    time_range = ("2019-02-01T00:30:00Z", "2019-02-01T02:00:00Z")
    for _ in range(2):
        written = backfill(
            make_hourly_call_archive(spark, {0: 1, 1: 2, 2: 3, 3: 4}),
            *lists,
            table,
            time_range,
        )
        assert_rows_equal(
            written.select("Hour", "CallDuration"), [(0, 1), (1, 2), (2, 3)]
        )
    original_mtimes = get_file_mtimes(tmp_path / "Year=2019/Month=2/Day=1/Hour=0")
    updated_archive = make_hourly_call_archive(spark, {0: 10, 1: 20, 2: None})
    reprocess_hour(updated_archive, *lists, table, aware_utc("01:00:00"))
    assert_rows_equal(
        reprocess_hour(updated_archive, *lists, table, aware_utc("02:00:00")).select(
            "Hour", "CallDuration"
        ),
        [(0, 1), (1, 20)],
    )
    assert original_mtimes and original_mtimes == get_file_mtimes(
        tmp_path / "Year=2019/Month=2/Day=1/Hour=0"
    )


def test_warehouse_loads_latest_file_per_hour_without_duplicates(
    spark, lists, tmp_path, monkeypatch
):
    published = str(tmp_path / "published")
    table = str(tmp_path / "warehouse")

    def publish(duration_by_hour):
        archive = make_hourly_call_archive(spark, duration_by_hour)
        publish_hours(bill_hours(archive, *lists), published, archive.hours())

    def raise_interrupted(*_):
        raise InterruptedError

    publish({0: 1, 1: 2, 2: 3})
    assert load_warehouse(spark, published, table, before=aware_utc("01:00:00")) == [
        aware_utc("00:00:00")
    ]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "save_progress", raise_interrupted)
        load_warehouse(spark, published, table)
    assert load_warehouse(spark, published, table) == [
        aware_utc("01:00:00"),
        aware_utc("02:00:00"),
    ]
    assert load_warehouse(spark, published, table) == []
    publish({1: 20, 2: None})
    load_warehouse(spark, published, table)
    totals = compute_control_totals(hourly_table(spark, table).read())
    assert_rows_equal(
        totals.select("Hour", "summary_rows", "call_duration"), [(0, 1, 1), (1, 1, 20)]
    )


def test_daily_rollup_rerun_overwrites_day(spark, lists, tmp_path):
    hourly = str(tmp_path / "hourly")
    daily = str(tmp_path / "daily")
    day = date(2019, 2, 1)
    backfill(make_hourly_call_archive(spark, {0: 1}), *lists, hourly)
    roll_up_days(spark, hourly, daily, [day])
    backfill(make_hourly_call_archive(spark, {23: 2}), *lists, hourly)
    assert_rows_equal(
        roll_up_days(spark, hourly, daily, [day]), [(day, "A", 2, 3, 0, 0.0, 0.0)]
    )


def test_surrogate_keys_are_stable_across_interrupted_repeated_and_restated_loads(
    spark, lists, tmp_path, monkeypatch
):
    hourly = str(tmp_path / "hourly")
    star = StarSchema(spark, str(tmp_path / "star"))
    subscribers = make_dataframe(
        spark,
        "subscribers",
        [{"subscribernumber": "A", "subscribername": name} for name in ("al", "Zoe")],
    )

    def bill_and_load(hour, *records):
        rows = (
            archived(cdr, f"2019/02/01/{hour}/mobile/cdr/0/00/00.avro")
            for cdr in records
        )
        backfill(
            TableArchive(make_dataframe(spark, "cdr_capture", rows)), *lists, hourly
        )
        return star.load(hourly, subscribers, make_dataframe(spark, "websites"))

    def raise_interrupted(*_):
        raise InterruptedError

    bill_and_load(
        "00", record("00:00", toNumber="B"), record("00:00", "data", None, uri="")
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "save_progress", raise_interrupted)
        bill_and_load("01", record("01:00", caller="B", toNumber="C"))
    first_partition = tmp_path / "star/facts/Year=2019/Month=2/Day=1/Hour=0"
    original_members = set(rows_of(star.members(NUMBER_DIMENSION)))
    original_mtimes = get_file_mtimes(first_partition)
    assert bill_and_load("01", record("01:00", caller="D", toNumber="A")) == [
        aware_utc("01:00")
    ]
    assert star.load(hourly, subscribers, make_dataframe(spark, "websites")) == []

    members = rows_of(star.members(NUMBER_DIMENSION))
    assert original_members < set(members) and len({key for _, key, *_ in members}) == 4
    assert original_mtimes and original_mtimes == get_file_mtimes(first_partition)
    expected_numbers = [
        ("A", 1, "Zoe", 1, 1),
        ("B", 1, None, 0, 1),
        ("C", 2, None, 0, 0),
        ("D", 2, None, 1, 0),
    ]
    assert_rows_equal(
        star.member_usage().drop("dimension", "member_key"),
        [*expected_numbers, ("", 1, None, 1, 0)],
    )
    with pytest.raises(ValueError, match="doesn't find exactly one member"):
        star.check(star.facts().fillna(-1, "site_key"))
