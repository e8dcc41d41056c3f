import pytest
from pyspark.errors import PySparkException

from celltally.schemas import INT, TEXT, build_schema
from celltally.sinks import keyed
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sinks.keyed import KeyedTable
from celltally.sinks.partitioned import PartitionedTable
from celltally.storage import Storage, StagingTables
from tests.compare import assert_rows_equal


def make_key_value_df(spark, values: str):
    return spark.sql(
        f"SELECT int(key) AS key, string(value) AS value FROM VALUES {values} AS given (key, value)"
    )


def folders(table: KeyedTable) -> set[str]:
    return {path.rpartition("/")[0] for path in table.read().inputFiles()}


def test_upserts_keep_one_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=3)
    table.upsert(make_key_value_df(spark, "(1, 'a'), (NULL, 'a'), (2, 'a')"))
    table.upsert(make_key_value_df(spark, "(1, NULL), (NULL, 'b')"))
    table.upsert(make_key_value_df(spark, "(7, 'b'), (8, 'b'), (9, 'b')"))
    assert_rows_equal(
        table.read(), [(1, None), (None, "b"), (2, "a"), (7, "b"), (8, "b"), (9, "b")]
    )
    table.upsert(make_key_value_df(spark, "(2, 'c'), (3, 'c')"))
    assert len(folders(table)) == 1
    table.upsert(make_key_value_df(spark, "(3, 'd')"))
    expected = [
        (1, None),
        (None, "b"),
        (2, "c"),
        (3, "d"),
        (7, "b"),
        (8, "b"),
        (9, "b"),
    ]
    assert_rows_equal(KeyedTable(spark, str(tmp_path)).read(), expected)


def test_compaction_merges_small_appends_across_restarts_and_skips_full_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FULL_FOLDER_BYTES", 30_000)
    KeyedTable(spark, str(tmp_path)).append(
        spark.range(10_000).selectExpr("int(id) AS key", "'bulk' AS value"), 0
    )
    full_folders = folders(KeyedTable(spark, str(tmp_path)))
    for batch_id in (1, 2, 3, 3, *range(4, 13)):
        table = KeyedTable(spark, str(tmp_path), max_layers=3)
        table.append(make_key_value_df(spark, "(1, 'drip')"), batch_id)
        assert full_folders < folders(table) and len(folders(table)) <= 4
    assert_rows_equal(
        table.read().groupBy("value").count(), [("bulk", 10_000), ("drip", 12)]
    )


def test_staging_tables_are_deleted_when_job_fails(spark):
    with pytest.raises(InterruptedError), StagingTables(spark) as staging:
        staged_df = staging.write(spark.range(3))
        files = (
            staged_df.inputFiles()
            + staging.replace(staged_df, staged_df.filter("id > 0")).inputFiles()
        )
        raise InterruptedError
    assert files and not any(map(Storage(spark).exists, files))


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "_GRACE_REWRITES", 0)
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=2)
    table.upsert(spark.range(10_000).selectExpr("int(id) AS key", "'old' AS value"))
    base_folders = folders(table)
    for key in range(3):
        table.upsert(make_key_value_df(spark, f"({key}, 'new')"))
    assert (
        base_folders < folders(table)
        and len(folders(table)) == len(list(tmp_path.glob("version-*"))) == 2
    )
    assert_rows_equal(
        table.read().groupBy("value").count(), [("old", 9997), ("new", 3)]
    )


def test_upsert_ignores_replayed_version_and_rejects_older_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, "(1, 'first')"), version=5)
    table.upsert(make_key_value_df(spark, "(1, 'again')"), version=5)
    assert_rows_equal(table.read(), [(1, "first")])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(make_key_value_df(spark, "(1, 'new job')"), version=0)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, "(1, 'kept')"))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(2).selectExpr(
                "int(id) AS key", "if(id = 1, raise_error('stopped'), 'x') AS value"
            )
        )
    assert_rows_equal(table.read(), [(1, "kept")])


def test_cleanup_deletes_only_superseded_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_GRACE_REWRITES", 1)
    KeyedTable(spark, str(tmp_path)).replace(
        make_key_value_df(spark, "(1, 'earlier run')")
    )
    table = KeyedTable(spark, str(tmp_path))
    for _ in range(3):
        table.replace(make_key_value_df(spark, "(1, 'this run')"))
    assert sorted(
        int(folder.name.split("-")[1]) for folder in tmp_path.glob("version-*")
    ) == [1, 3, 4]


def test_micro_batch_log_ignores_replay_and_rejects_new_checkpoint(spark, tmp_path):
    log = MicroBatchLog(spark, str(tmp_path))
    for batch_id, value in ((0, "a"), (1, "b"), (1, "replayed")):
        log.append(make_key_value_df(spark, f"({batch_id}, '{value}')"), batch_id)
    with pytest.raises(ValueError, match="another checkpoint"):
        log.append(make_key_value_df(spark, "(0, 'new job')"), 0)
    assert_rows_equal(log.read(), [(0, "a"), (1, "b")])


def test_write_json_overwrites_on_non_default_file_system(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./data", tmp_path.as_uri()
    )
    storage = Storage(spark)
    path = "viewfs://tests/data/new/state.json"
    for version in (1, 2):
        storage.write_json(path, {"edition": version})
    assert storage.read_json(path) == {"edition": 2}
    assert list(storage.walk("viewfs://tests/data/new")) == [path]


def test_storage_release_does_not_delete_unmanaged_folder(spark, tmp_path):
    Storage(spark).release(str(tmp_path))
    assert tmp_path.exists()


def test_replace_clears_specified_partitions_and_preserves_others(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), build_schema(key=INT, value=TEXT), ["key"]
    )
    assert table.read().count() == 0
    table.append(
        make_key_value_df(spark, "(1, 'old'), (2, 'old'), (3, 'old'), (NULL, 'old')")
    )
    table.replace(make_key_value_df(spark, "(1, 'new')"), [[1], [2], [None], [9]])
    assert_rows_equal(table.read(), [(1, "new"), (3, "old")])
