"""Tests that streaming results match a single-pass run regardless of micro-batch boundaries or crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_trunc
from celltally.sinks.deliveries import MicroBatchLog
from celltally.sources.archive import AvroArchive
from celltally.sources.tables import read_table
from celltally.streaming import (
    archiver,
    fraud_scores,
    quarantine,
    sessions,
    tower_load,
)
from tests.compare import assert_rows_equal, rows_of


@pytest.fixture
def run_in_pieces(feed, odd_dir):
    """Run a job over the edge-case feed in three micro-batches, replaying the second to simulate crash recovery."""
    messages = (
        pq.read_table(f"{odd_dir}/cdr_feed.parquet").sort_by("enqueuedtime").to_pylist()
    )
    batch_size = len(messages) // 3

    def run(start_job):
        for i, batch in enumerate(
            [
                messages[:batch_size],
                messages[batch_size : 2 * batch_size],
                messages[2 * batch_size :],
            ]
        ):
            feed.deliver(*batch)
            query_or_queries = start_job()
            queries = (
                query_or_queries
                if isinstance(query_or_queries, list)
                else [query_or_queries]
            )
            for query in queries:
                query.awaitTermination()
            if i == 1:
                feed.forget_last_commit()
        return queries[0]

    return run


def assert_state_evicted(query):
    removed = zip(
        *(
            [state.numRowsRemoved for state in progress.stateOperators]
            for progress in query.recentProgress
        )
    )
    totals = [sum(counts) for counts in removed]
    assert totals and all(totals)


def test_closed_sessions_are_evicted_from_state(spark, feed, run_in_pieces):
    assert_state_evicted(
        run_in_pieces(lambda: sessions.run_sessions(spark, feed.consumer, feed.output))
    )


def test_every_message_is_accepted_or_quarantined_with_its_body(
    spark, feed, odd_dir, run_in_pieces
):
    paths = f"{feed.output}/accepted", f"{feed.output}/quarantine"
    run_in_pieces(lambda: quarantine.run_quarantine(spark, feed.consumer, *paths))
    accepted_df, quarantined_df = (MicroBatchLog(spark, path).read() for path in paths)
    messages_df = read_table(spark, odd_dir, "cdr_feed")
    keys = ["partitionid", "sequencenumber"]
    assert_rows_equal(
        accepted_df.select(*keys).union(quarantined_df.select(*keys)),
        rows_of(messages_df.select(*keys)),
    )
    assert_rows_equal(
        quarantined_df.select(*keys, "body"),
        rows_of(messages_df.join(accepted_df, keys, "left_anti").select(*keys, "body")),
    )


def test_every_message_is_archived_exactly_once(spark, feed, odd_dir, run_in_pieces):
    run_in_pieces(lambda: archiver.run_archiver(spark, feed.consumer, feed.output))
    columns = ["partitionid", "sequencenumber", "body"]
    expected_df = read_table(spark, odd_dir, "cdr_feed").select(
        date_trunc("hour", "enqueuedtime"), *columns
    )
    assert_rows_equal(
        AvroArchive(spark, feed.output).read().select("folder_hour", *columns),
        rows_of(expected_df),
    )
    assert [path.name for path in Path(feed.output).iterdir()] == ["2019"]


def test_caller_estimates_match_single_pass(spark, feed, odd_dir, run_in_pieces):
    expected = rows_of(tower_load.hourly_tower_callers(spark, odd_dir))
    run_in_pieces(
        lambda: tower_load.run_tower_callers(spark, feed.consumer, feed.output)
    )
    assert_rows_equal(spark.table("tower_callers"), expected)


def test_fraud_scores_match_single_pass(spark, feed, odd_dir, run_in_pieces, tmp_path):
    expected = rows_of(fraud_scores.live_fraud_scores(spark, odd_dir))
    model_path = str(tmp_path / "model.json")
    history_df = read_table(spark, odd_dir, "cdr_history")
    cases_df = read_table(spark, odd_dir, "fraud_cases")
    fraud_scores.train_live_model(history_df, cases_df, model_path)
    run_in_pieces(
        lambda: fraud_scores.run_fraud_scores(
            spark, feed.consumer, model_path, feed.output
        )
    )
    assert len({risk for *_, risk in expected}) > 1
    assert_rows_equal(spark.table("fraud_scores"), expected)
