"""End-to-end tests for the CLI commands, run in the order an operator would run them."""

import shlex
from datetime import date, timedelta

import pytest

from celltally.cli import build_parser, main
from celltally.sinks.keyed import KeyedTable
from tests.builders import message, record, aware_utc, write_lookup_table
from tests.compare import assert_rows_equal


def run(command: str) -> None:
    main(shlex.split(command))


def test_pipeline_from_feed_to_daily_totals(spark, feed, tmp_path, capsys):
    for name in ("subscribers", "websites", "offers"):
        write_lookup_table(tmp_path / f"{name}.json", [])
    towers = write_lookup_table(
        tmp_path / "towers.json", [{"towerId": "T1", "Name": "North"}]
    )
    feed.deliver(
        message(record("00:01:00", duration=60)),
        message(record("00:59:00", duration=5)),
    )
    subscribers = f"--subscribers {tmp_path}/subscribers.json"

    jobs = {
        "hot": f"--towers {towers}",
        "live": f"--towers {towers}",
        "warm": subscribers,
        "archive": "",
    }
    for job, options in jobs.items():
        source = f"--feed {tmp_path}/feed --start earliest --drain"
        run(
            f"{job} {source} {options} --checkpoint {tmp_path}/checkpoints/{job} --output {tmp_path}/{job}"
        )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/hot").select("towername", "duration"),
        [("North", 60), ("North", 5)],
    )
    assert_rows_equal(
        KeyedTable(spark, f"{tmp_path}/live").read(), [(None, 2, "North")]
    )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/warm").select("callduration"), [(60,)]
    )

    archive = f"--archive {tmp_path}/archive"
    offers = f"--offers {tmp_path}/offers.json"
    run(
        f"cold {archive} {subscribers} {offers} --hour 2019-02-01T01:00Z --output {tmp_path}/files"
    )
    run(f"warehouse --published {tmp_path}/files --output {tmp_path}/warehouse")
    run(f"daily --hourly {tmp_path}/warehouse --output {tmp_path}/daily")
    daily = spark.read.parquet(f"{tmp_path}/daily")
    assert_rows_equal(
        daily.select("billing_day", "call_duration"), [(date(2019, 2, 1), 65)]
    )

    run(
        f"sql {archive} --lists {tmp_path} 'SELECT Name, count(*) FROM records JOIN towers USING (towerId) GROUP BY 1'"
    )
    assert "|North|       2|" in capsys.readouterr().out


def test_source_and_sink_connectors_are_configurable(spark, feed, tmp_path):
    for name in ("subscribers", "websites", "offers"):
        write_lookup_table(tmp_path / f"{name}.json", [])
    write_lookup_table(tmp_path / "towers.json", [{"towerId": "T1", "Name": "North"}])
    feed.deliver(
        message(record("00:01:00", duration=60)),
        message(record("00:03:00", duration=5)),
    )
    sql_text = """SELECT Name, sum(duration) AS duration FROM records JOIN towers USING (towerId)
                  GROUP BY Name, window(eventdate, '1 minute')"""
    for job, expected in (
        (f'live-sql "{sql_text}" --lateness 60', [60]),
        ("enrich", [60, 5]),
    ):
        job_dir = tmp_path / job.split()[0]
        source = f"--feed-connector parquet --feed-option path={tmp_path}/feed --start earliest --drain"
        sink = f"--store-connector orc --store-option path={job_dir}/store"
        run(
            f"{job} {source} {sink} --lists {tmp_path} --checkpoint {job_dir}/checkpoint"
        )
        actual = spark.read.orc(f"{job_dir}/store").select("name", "duration")
        assert_rows_equal(actual, [("North", seconds) for seconds in expected])


def test_query_writes_report_to_output_path(spark, odd_dir, tmp_path):
    run(f"query weekly_retention --data {odd_dir} --output {tmp_path}/report")
    assert "retention" in spark.read.parquet(f"{tmp_path}/report").columns


@pytest.mark.parametrize(
    ("option", "start"),
    [
        ("", "latest"),
        ("--start 600", timedelta(seconds=600)),
        ("--start 2019-02-01T00:00:00Z", aware_utc("00:00:00")),
    ],
)
def test_start_positions(option, start):
    assert (
        build_parser()
        .parse_args(f"archive --feed f --checkpoint c --output o {option}".split())
        .start
        == start
    )


def test_missing_input_directory_exits_with_error(spark, tmp_path):
    for command in ("load-records --archive", "warehouse --published"):
        with pytest.raises(SystemExit, match="there is no .*typo"):
            run(f"{command} {tmp_path}/typo --output {tmp_path}/output")


def test_hour_without_time_zone_is_rejected_before_job_starts():
    with pytest.raises(SystemExit):
        run(
            "cold --archive a --subscribers s --offers o --output p --hour 2019-02-01T00:00:00"
        )
