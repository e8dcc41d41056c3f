from dataclasses import replace
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from celltally import storage
from celltally.extracts.messages import event_time_texts
from celltally.schemas import OFFERS_SCHEMA, SUBSCRIBERS_SCHEMA, TOWERS_SCHEMA
from celltally.sources.archive import AvroArchive
from celltally.sources.feed import EARLIEST, LATEST, Feed
from celltally.sources.lists import read_lookup_table
from celltally.streaming.archiver import run_archiver
from celltally.streaming.consumption import run_consumption
from tests.builders import (
    naive_utc,
    message,
    record,
    aware_utc,
    write_avro,
    write_lookup_table,
    write_tables,
)
from tests.compare import assert_rows_equal


def test_lookup_table_preserves_all_rows_and_casts_values(spark, tmp_path):
    tower = {
        "towerid": "007",
        "NAME": 'Ōra "Hill"\n',
        "Longitude": -41,
        "Latitude": None,
        "owner": "x",
    }
    towers_df = read_lookup_table(
        spark,
        write_lookup_table(tmp_path / "towers.json", [tower, tower, {}]),
        TOWERS_SCHEMA,
    )
    assert towers_df.columns == TOWERS_SCHEMA.names
    assert_rows_equal(
        towers_df,
        [("007", 'Ōra "Hill"\n', None, None, -41.0, None)] * 2 + [(None,) * 6],
    )
    path = write_lookup_table(
        tmp_path / "subscribers.json",
        [{"SubscriberNumber": 21000}, {"SubscriberNumber": "+21"}],
    )
    assert_rows_equal(
        read_lookup_table(spark, path, SUBSCRIBERS_SCHEMA),
        [("21000", None, None), ("+21", None, None)],
    )
    assert read_lookup_table(spark, path).columns == ["SubscriberNumber"]


def test_lookup_table_accepts_empty_array_and_rejects_malformed_json(spark, tmp_path):
    assert (
        read_lookup_table(
            spark, write_lookup_table(tmp_path / "empty.json", []), OFFERS_SCHEMA
        ).count()
        == 0
    )
    # The JSON is intentionally truncated.
    (tmp_path / "broken.json").write_text('[{"uri": "a.example"}, {"uri": ')
    with pytest.raises(Py4JJavaError, match="Malformed"):
        read_lookup_table(spark, str(tmp_path / "broken.json"), OFFERS_SCHEMA).collect()


def test_lookup_table_rejects_missing_key_column_and_uncastable_values(spark, tmp_path):
    with pytest.raises(ValueError, match="has no uri"):
        read_lookup_table(
            spark,
            write_lookup_table(tmp_path / "url.json", [{"url": "a.example"}]),
            OFFERS_SCHEMA,
        )
    with pytest.raises(ValueError, match="arrays or objects"):
        read_lookup_table(
            spark,
            write_lookup_table(tmp_path / "nested.json", [{"uri": ["a.example"]}]),
            OFFERS_SCHEMA,
        )
    with pytest.raises(PySparkException, match="isn't a number: 0,5"):
        read_lookup_table(
            spark,
            write_lookup_table(
                tmp_path / "comma.json", [{"uri": "a", "costpermb": "0,5"}]
            ),
            OFFERS_SCHEMA,
        ).collect()


def test_archive_reads_only_completed_feed_files_in_valid_hour_partitions(
    spark, tmp_path
):
    root = tmp_path / "archive"
    valid_paths = [
        "2019/02/01/00/mobile/cdr/3/15/00.avro",
        "2019/02/01/02/mobile/cdr/10/00/00.avro",
    ]
    ignored_paths = [
        "2019/02/01/00/mobile/cdr-test/3/15/00.avro",
        "2019/02/01/00/mobile/cdr/3/too-shallow.avro",
        "2019/02/01/01/mobile/cdr/3/15/00.avro.tmp",
        "2019/02/30/00/mobile/cdr/3/15/00.avro",
    ]
    for path in valid_paths + ignored_paths:
        write_avro(spark, root, path, [b"x"])
    archive = AvroArchive(spark, str(root))
    assert archive.hours() == [aware_utc("00:00:00"), aware_utc("02:00:00")]
    assert_rows_equal(
        archive.read().select("filepath", "folder_hour", "partitionid", "body"),
        [
            (valid_paths[0], naive_utc("00:00:00"), "3", b"x"),
            (valid_paths[1], naive_utc("02:00:00"), "10", b"x"),
        ],
    )
    assert [
        path.endswith(valid_paths[1])
        for path in archive.read([aware_utc("02:00:00")]).inputFiles()
    ] == [True]
    assert archive.read([aware_utc("05:00:00")]).count() == 0
    assert_rows_equal(
        archive.files().select("filepath", "size"),
        [(path, (root / path).stat().st_size) for path in valid_paths],
    )
    assert archive.files([aware_utc("05:00:00")]).count() == 0


def test_archiver_preserves_unusual_partition_ids_and_rejects_unsafe_ones(spark, feed):
    partition_ids = ["01", "a b+c%20", "é=1"]
    feed.deliver(
        *(message(b"", partitionid=partition_id) for partition_id in partition_ids)
    )
    run_archiver(spark, feed.consumer, feed.output).awaitTermination()
    assert_rows_equal(
        AvroArchive(spark, feed.output).read().select("partitionid"),
        [(partition_id,) for partition_id in partition_ids],
    )
    feed.deliver(message(b"", partitionid=".."))
    with pytest.raises(StreamingQueryException, match="can't name a folder"):
        run_archiver(spark, feed.consumer, feed.output).awaitTermination()


@pytest.mark.parametrize(
    ("start", "first"),
    [
        (EARLIEST, 0),
        ("2019-02-01T13:30:00+13:00", 1),
        (timedelta(seconds=600), 3),
        (LATEST, 4),
    ],
)
def test_consumer_resolves_start_position_only_on_first_run(spark, feed, start, first):
    times = [
        "00:29:59.999",
        "00:30:00",
        "00:49:59.999",
        "00:50:00",
        "01:00:00",
        "01:10:00",
    ]
    messages = [
        message(record("00:00:00"), time, sequencenumber=offset)
        for offset, time in enumerate(times)
    ]
    for batch, launch_time in ((messages[:4], "01:00:00"), (messages[4:], "09:00:00")):
        feed.deliver(*batch)
        consumer = replace(
            feed.consumer, start=start, launched_at=aware_utc(launch_time)
        )
        run_consumption(spark, consumer, feed.output).awaitTermination()
    assert_rows_equal(spark.table("consumption"), [("0", 6 - first, first, 5, None)])


def test_kafka_feed_maps_columns_and_start_positions(spark):
    feed = Feed.kafka("broker.example:9092", "cdr")
    kafka_df = spark.sql(
        "SELECT binary('T1'), binary('{}'), 2, 7L, timestamp'2019-02-01'"
    )
    kafka_df = kafka_df.toDF("key", "value", "partition", "offset", "timestamp")
    assert_rows_equal(
        feed.as_messages(kafka_df), [(7, "2", naive_utc("00:00:00"), "T1", b"{}")]
    )
    assert feed.reader_options(None)["startingOffsets"] == "earliest"
    assert (
        feed.reader_options(aware_utc("00:00:00"))["startingTimestamp"]
        == "1548979200000"
    )


def test_results_are_utc_regardless_of_session_time_zone(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, cdr_feed=[message({"eventDate": "2019-02-01 00:00:02"})]
    )
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_rows_equal(
        event_time_texts(spark, data_dir).select("event_time"),
        [("2019-02-01T00:00:02.000Z",)],
    )


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_work_folder(spark, "anything")
