"""Tests that skew-aware operators match their native Spark equivalents and distribute hot keys across partitions."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, last, lit, row_number, spark_partition_id

from celltally.operators.ordered import (
    collapse_runs,
    latest,
    with_window_columns,
    max_before,
    lag_value,
    sum_before,
)
from celltally.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    NUM_SALT_BUCKETS,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
    filter_by_keys,
)
from tests.builders import settings
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    count_shuffled_rows,
)

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third of the keys are 'hot' and a third null. Timestamps have ties, gaps and nulls."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END AS key",
        "if(id % 97 = 0, NULL, timestamp_seconds(pmod(hash(id), 400) * pmod(hash(id, 1), 30))) AS time",
        "nullif(pmod(hash(id, 2), 4), 3) AS value",
    )


def max_partition_fraction(df):
    sizes = [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null(events):
    assert_rows_equal(find_hot_keys(events, ["key"]), [("hot",), (None,)])


def test_window_columns_match_native_window(events):
    window_cols = {
        "a": lag_value("value"),
        "b": sum_before("value"),
        "c": max_before(F.hash("id")),
        "d": latest("value"),
    }
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = (F.sum("value"), F.max(F.hash("id")), last("value", ignorenulls=True))
    expected_cols = [
        lag("value").over(window),
        *(aggregate.over(preceding_window) for aggregate in aggregates),
    ]
    result_df = with_window_columns(events, ["key"], ["time", "id"], **window_cols)
    assert_rows_equal(result_df, rows_of(events.select("*", *expected_cols)))


def test_window_columns_distribute_hot_key_across_partitions(spark, events):
    with settings(spark, NO_AQE_CONF):
        result_df = with_window_columns(
            events.filter("key = 'hot'"), ["key"], ["time", "id"], a=lag_value("id")
        )
        assert max_partition_fraction(result_df.filter("a IS NOT NULL")) < 0.3


@pytest.mark.parametrize(
    ("time", "order"),
    [("id % 7", ["time", "id"]), ("0", ["time", "id"]), ("0", ["time"])],
)
def test_window_columns_distribute_hot_key_with_bursty_or_identical_timestamps(
    spark, time, order
):
    columns = [
        "id",
        "if(id % 3 = 0, -1, id % 999) AS key",
        f"timestamp_millis({time}) AS time",
    ]
    df = spark.range(30_000).selectExpr(*columns)
    with settings(spark, NO_AQE_CONF):
        result = with_window_columns(
            df, ["key"], order, rank=sum_before(lit(1))
        ).withColumn("task", spark_partition_id())
        result = result.fillna(0).collect()
    assert max(Counter(row.task for row in result if row.key == -1).values()) < 4_000
    expected = df.select(
        "key", *order, row_number().over(Window.partitionBy("key").orderBy(*order)) - 1
    ).collect()
    assert_rows_equal(
        [(row.key, *(row[name] for name in order), row["rank"]) for row in result],
        expected,
    )


def test_collapse_runs_matches_reference_implementation(events):
    expected = []
    for key, rows in groupby(
        rows_of(events.orderBy("key", "time", "id")), lambda row: row[1]
    ):
        runs = [
            (value, [row[2] for row in run])
            for value, run in groupby(rows, lambda row: row[3])
        ]
        adjacent_runs = zip([(None, None), *runs], runs, [*runs[1:], (None, [None])])
        non_null_runs = [
            (prev_run[0], run, next_run[1][0])
            for prev_run, run, next_run in adjacent_runs
            if run[0] is not None
        ]
        for run_number, (prev_value, (value, times), next_time) in enumerate(
            non_null_runs, 1
        ):
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    prev_value,
                    times[0],
                    times[-1],
                    next_time,
                    len(times),
                )
            )
    assert_rows_equal(collapse_runs(events, "key", ["time", "id"], "value"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, events, how):
    lookup_df = spark.range(30).selectExpr(
        "if(id < 2, 'hot', nullif(string(id), '7')) AS key", "id AS detail"
    )
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        assert_rows_equal(
            join_lookup(events, lookup_df, "key", how),
            rows_of(events.join(lookup_df, "key", how)),
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, events):
    lookup_df = spark.range(1000).selectExpr(
        "if(id = 0, 'hot', string(-id)) AS key", "id AS detail"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(events, lookup_df, "key")
    )
    with settings(
        spark, NO_BROADCAST_CONF | NO_AQE_CONF | {BROADCAST_LIMIT_SETTING: "1000"}
    ):
        joined_df = join_lookup(events, lookup_df, "key", "inner")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.35


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 'hot', string(id)) AS key", "md5(string(id))"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key").withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(row.task for row in joined_df.collect())
    assert rows_per_task.total() == 60_000
    assert max(rows_per_task.values()) < 15_000


def test_small_table_with_high_row_count_is_not_broadcast(spark, tmp_path):
    spark.range(3_000_000).write.parquet(str(tmp_path / "list"))
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "list")))


def test_salting_replicates_only_hot_keys(spark, events):
    lookup_df = spark.range(50_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS detail"
    )
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        assert (
            count_shuffled_rows(join_lookup(events, lookup_df, "key"))
            < 6_000 + 50_000 + NUM_SALT_BUCKETS + 1_000
        )


@pytest.mark.parametrize("numbers", [10, 3_000])
def test_small_batch_does_not_shuffle_entire_lookup_table(spark, numbers):
    batch_df, lookup_df = (
        spark.range(num_rows).selectExpr("string(id) AS key")
        for num_rows in (numbers, 500_000)
    )
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        joined_df = join_lookup(
            batch_df, filter_by_keys(lookup_df, batch_df), "key", "inner"
        )
        assert (
            joined_df.count() == numbers
            and count_shuffled_rows(joined_df) <= 4 * numbers
        )
