"""Command-line interface with one subcommand per job, plus `query` for reports."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from celltally.catalog import discover_queries
from celltally.functions.times import LATENESS_SECONDS, hour_holding, parse_instant
from celltally.operators.accounts import get_closed_numbers
from celltally.plans import (
    analyst,
    cold,
    daily,
    erasure,
    record_table,
    restatement,
    subscriber_list,
    warehouse,
)
from celltally.plans.star_schema import StarSchema
from celltally.schemas import OFFERS_SCHEMA, SUBSCRIBERS_SCHEMA
from celltally.session import build_session
from celltally.sinks.documents import DocumentStore
from celltally.sinks.receivers import PayloadSender, FolderReceiver, HttpReceiver
from celltally.sources.archive import CDR_FEED, AvroArchive
from celltally.sources.feed import EARLIEST, LATEST, Consumer, Feed, StartPosition
from celltally.sources.lists import read_lookup_table, read_lookup_tables
from celltally.sources.tables import read_tables
from celltally.storage import Storage
from celltally.streaming import (
    allowance,
    archiver,
    fraud_scores,
    hot,
    lagging,
    live,
    live_sql,
    plan_traffic,
    profiles,
    quarantine,
    resends,
    returned_calls,
    sessions,
    silence,
    sms_bursts,
    tower_load,
    warm,
)

Arguments = argparse.Namespace

_PATH_HELP = {
    "towers": "multi-line JSON list of towers",
    "subscribers": "multi-line JSON list of subscribers",
    "offers": "multi-line JSON list of offers",
    "lists": "folder with towers.json, subscribers.json, websites.json and offers.json",
    "output": "folder for the job's result",
    "rejected": "folder for the messages that are set aside",
    "model": "file of the fraud model",
    "plans": "folder of published subscriber plans",
    "published": "folder of published hour files",
    "hourly": "hourly summary table",
    "history": "stored history table",
    "records": "Parquet files of typed records",
    "changes": "Parquet files of subscriber changes",
    "data": "data folder, with one <table>.parquet per table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand. Cluster settings come from spark-submit."""
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(f"celltally {args.command}"), args)
    except FileNotFoundError as error:
        raise SystemExit(f"celltally {args.command}: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler that takes the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        "celltally", description="Analytics for mobile call detail records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    _add_stream_commands(subparsers)
    _add_archive_commands(subparsers)
    _add_table_commands(subparsers)
    return parser


def _add_stream_commands(subparsers) -> None:
    def add_job(
        name: str, summary: str, path_args: str, start_job: Callable
    ) -> argparse.ArgumentParser:
        command = _add_command(
            subparsers,
            name,
            summary,
            path_args,
            lambda spark, a: _run_stream(spark, a, start_job),
        )
        _add_consumer_options(command)
        return command

    command = add_job("hot", "push every record to the dashboard", "towers", _start_hot)
    receiver_group = command.add_mutually_exclusive_group(required=True)
    receiver_group.add_argument(
        "--url-from",
        metavar="VARIABLE",
        help="environment variable that holds the dashboard's URL",
    )
    receiver_group.add_argument(
        "--output", help="folder that receives the payloads instead"
    )
    command.add_argument("--rows-per-request", type=int, default=1)
    command.set_defaults(interval="1 second")

    command = _add_store_options(
        add_job(
            "warm",
            "append finished ten-minute call summaries",
            "subscribers",
            _start_warm,
        )
    )
    command.add_argument(
        "--keep-keys", action="store_true", help="store each summary's window and tower"
    )
    command.add_argument(
        "--rejected",
        help="folder for calls dated so far ahead that they would close windows early",
    )

    command = _add_store_options(
        add_job(
            "live-sql",
            "append a SQL question's finished windows",
            "lists",
            _start_live_sql,
        )
    )
    command.add_argument("question", help="Spark SQL over records and the four lists")
    command.add_argument(
        "--lateness",
        type=int,
        default=LATENESS_SECONDS,
        help="seconds to wait for late records",
    )

    for name, summary, job in (
        (
            "align",
            "relay a feed with lagging partitions in enqueue order",
            lagging.run_aligned_feed,
        ),
        (
            "complete-counts",
            "count messages per tower, waiting for lagging partitions",
            lagging.run_complete_counts,
        ),
    ):
        command = add_job(
            name, summary, "output", _bind_path_args(job, "partitions output")
        )
        command.add_argument(
            "--partitions",
            nargs="+",
            required=True,
            help="the broker partitions to wait for",
        )

    # These jobs take their paths as positional arguments, in the order listed here.
    for name, summary, path_args, job in (
        (
            "live",
            "keep running totals per tower name",
            "towers output",
            live.run_tower_traffic,
        ),
        (
            "events",
            "keep every record with its tower",
            "towers output",
            live.run_event_view,
        ),
        (
            "open-windows",
            "keep all ten-minute call totals current",
            "subscribers output",
            warm.run_open_windows,
        ),
        (
            "archive",
            "archive the raw feed in hour folders",
            "output",
            archiver.run_archiver,
        ),
        (
            "quarantine",
            "split billable records from bad messages",
            "output rejected",
            quarantine.run_quarantine,
        ),
        (
            "drop-resends",
            "pass each record on once",
            "output rejected",
            resends.run_drop_resends,
        ),
        (
            "tower-callers",
            "estimate distinct numbers per tower and hour",
            "output",
            tower_load.run_tower_callers,
        ),
        (
            "tower-silence",
            "report towers that stop sending",
            "output",
            silence.run_tower_silence,
        ),
        (
            "allowance",
            "raise daily data allowance alerts",
            "output",
            allowance.run_allowance_alerts,
        ),
        (
            "profiles",
            "keep one profile per subscriber",
            "output",
            profiles.run_profiles,
        ),
        (
            "plan-traffic",
            "keep traffic per data plan",
            "plans output",
            plan_traffic.run_plan_traffic,
        ),
        (
            "fraud-scores",
            "keep each number's fraud risk",
            "model output",
            fraud_scores.run_fraud_scores,
        ),
    ):
        add_job(name, summary, path_args, _bind_path_args(job, path_args))

    _add_store_options(
        add_job(
            "enrich",
            "append records with details from all lists",
            "lists",
            _start_enrichment,
        )
    )
    _add_rejected_option(
        add_job("sessions", "append finished data sessions", "output", _start_sessions)
    )

    # These jobs also take a document store after their paths.
    for name, summary, path_args, job in (
        (
            "usage",
            "append ten-minute usage summaries",
            "offers",
            warm.run_usage_summary,
        ),
        (
            "tower-load",
            "append each tower's sliding load",
            "",
            tower_load.run_sliding_load,
        ),
        (
            "sms-bursts",
            "raise alerts on bursts of texts",
            "",
            sms_bursts.run_sms_bursts,
        ),
        (
            "returned-calls",
            "pair missed and returned calls",
            "",
            returned_calls.run_returned_calls,
        ),
    ):
        _add_rejected_option(
            _add_store_options(
                add_job(name, summary, path_args, _bind_store_args(job, path_args))
            )
        )


def _add_archive_commands(subparsers) -> None:
    def add_job(
        name: str, summary: str, path_args: str, handler: Callable
    ) -> argparse.ArgumentParser:
        command = _add_command(subparsers, name, summary, path_args, handler)
        command.add_argument(
            "--archive", required=True, help="root of the Avro archive"
        )
        command.add_argument(
            "--feed-name", default=CDR_FEED, help="the feed's folder within each hour"
        )
        return command

    command = add_job(
        "cold",
        "bill one hour and publish it as one file",
        "subscribers offers output",
        _run_cold,
    )
    command.add_argument(
        "--hour", required=True, type=hour_holding, help="an ISO instant in the hour"
    )

    command = add_job(
        "backfill",
        "bill many hours into an hourly table",
        "subscribers offers output",
        _run_backfill,
    )
    command.add_argument(
        "--span",
        nargs=2,
        type=hour_holding,
        metavar=("FIRST", "LAST"),
        help="default: all hours",
    )

    for name, summary, job in (
        (
            "load-records",
            "decode the archive into a typed table",
            record_table.load_records,
        ),
        (
            "restate-usage",
            "merge new archive hours into usage by event hour",
            restatement.restate_usage,
        ),
    ):
        command = add_job(
            name,
            summary,
            "output",
            lambda spark, a: a.job(spark, _build_archive(spark, a), a.output, a.hours),
        )
        command.add_argument(
            "--hours",
            nargs="+",
            type=hour_holding,
            help="ISO instants; default: all hours",
        )
        command.set_defaults(job=job)

    command = add_job(
        "sql", "answer a question in SQL over the archive", "lists", _run_sql
    )
    command.add_argument(
        "question", help="Spark SQL over records, billing_summary and the four lists"
    )
    command.add_argument(
        "--output", help="new folder for the answer; default: show its first rows"
    )


def _add_table_commands(subparsers) -> None:
    _add_command(
        subparsers,
        "warehouse",
        "load published hour files",
        "published output",
        _run_warehouse,
    )
    _add_command(
        subparsers,
        "star",
        "load hourly summaries into facts and dimensions",
        "hourly lists output",
        _run_star,
    )
    _add_command(
        subparsers,
        "merge-subscribers",
        "apply subscriber changes",
        "subscribers changes output",
        _run_merge,
    )
    _add_command(
        subparsers,
        "store-history",
        "add records to the stored history",
        "records history",
        _run_store_history,
    )
    _add_command(
        subparsers,
        "erase",
        "erase closed accounts from the history",
        "changes history output",
        _run_erase,
    )
    _add_command(
        subparsers,
        "publish-plans",
        "publish a new subscriber list",
        "subscribers plans",
        _run_publish_plans,
    )
    _add_command(
        subparsers,
        "train-fraud",
        "train the model for fraud-scores",
        "data model",
        _run_train_fraud,
    )

    command = _add_command(
        subparsers,
        "daily",
        "roll hourly summaries up to days",
        "hourly output",
        _run_daily,
    )
    command.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all days"
    )

    command = _add_command(
        subparsers,
        "query",
        "run a report, model or replay over a data folder",
        "data",
        _run_query,
    )
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )


def _add_command(
    subparsers, name: str, summary: str, path_args: str, handler: Callable
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(name, help=summary, description=summary)
    for arg in path_args.split():
        command.add_argument(f"--{arg}", required=True, help=_PATH_HELP[arg])
    command.set_defaults(run=handler)
    return command


def _add_consumer_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", help="folder in which Parquet files of messages arrive"
    )
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    source_group.add_argument(
        "--feed-connector",
        metavar="FORMAT",
        help="any other streaming source that Spark knows",
    )
    _add_key_value_option(command, "--feed-option", "an option of the source")
    _add_key_value_option(
        command, "--feed-column", "a message column and the source's name for it"
    )
    command.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for this job's position and state",
    )
    command.add_argument(
        "--start",
        type=_parse_start_position,
        default=LATEST,
        help="latest (default), earliest, an instant, or seconds back",
    )
    command.add_argument(
        "--interval",
        default="10 seconds",
        help="time between deliveries; default: %(default)s",
    )
    command.add_argument("--drain", action="store_true", help="stop after catching up")


def _add_store_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    store_group = command.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--output", help="folder for the documents")
    store_group.add_argument(
        "--store-connector",
        metavar="FORMAT",
        help="any other streaming sink that Spark knows",
    )
    command.add_argument(
        "--output-format",
        default="json",
        help="file format in the folder; default: json",
    )
    _add_key_value_option(command, "--store-option", "an option of the store")
    return command


def _add_rejected_option(command: argparse.ArgumentParser) -> None:
    help_text = "folder for the messages that arrive behind the watermark"
    command.add_argument(
        "--rejected", type=partial(DocumentStore, format="parquet"), help=help_text
    )


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    command.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _parse_start_position(text: str) -> StartPosition:
    if text in (EARLIEST, LATEST):
        return text
    return _parse_seconds(text) if text.isdigit() else parse_instant(text)


def _bind_path_args(job: Callable, path_args: str) -> Callable:
    return lambda spark, consumer, a: job(
        spark, consumer, *(getattr(a, arg) for arg in path_args.split())
    )


def _bind_store_args(job: Callable, path_args: str) -> Callable:
    def start_job(spark: SparkSession, consumer: Consumer, a: Arguments):
        return _bind_path_args(
            partial(job, store=_build_store(a), stragglers=a.rejected), path_args
        )(spark, consumer, a)

    return start_job


def _build_store(a: Arguments) -> DocumentStore:
    return DocumentStore(
        a.output, a.store_connector or a.output_format, dict(a.store_option)
    )


def _run_stream(spark: SparkSession, a: Arguments, start_job: Callable) -> None:
    if a.kafka:
        feed = Feed.kafka(*a.kafka, **dict(a.feed_option))
    else:
        feed = Feed(
            a.feed,
            a.feed_connector or "parquet",
            dict(a.feed_option),
            dict(a.feed_column),
        )
    query_or_queries = start_job(
        spark,
        Consumer(feed, a.checkpoint, a.start, drain=a.drain, interval=a.interval),
        a,
    )
    queries = (
        query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]
    )
    try:
        # Poll every query in turn so the job fails as soon as any query fails.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_hot(spark: SparkSession, consumer: Consumer, a: Arguments):
    if a.url_from:
        receiver = HttpReceiver(os.environ[a.url_from])
    else:
        receiver = FolderReceiver(Storage(spark).qualified(a.output))
    return hot.run_hot(
        spark, consumer, a.towers, PayloadSender(receiver, a.rows_per_request)
    )


def _start_warm(spark: SparkSession, consumer: Consumer, a: Arguments):
    if a.rejected:
        return warm.run_warm_with_quarantine(
            spark,
            consumer,
            a.subscribers,
            _build_store(a),
            DocumentStore(a.rejected),
            a.keep_keys,
        )
    return warm.run_warm(spark, consumer, a.subscribers, _build_store(a), a.keep_keys)


def _start_enrichment(spark: SparkSession, consumer: Consumer, a: Arguments):
    return live.run_enrichment(spark, consumer, a.lists, _build_store(a))


def _start_sessions(spark: SparkSession, consumer: Consumer, a: Arguments):
    return sessions.run_sessions(spark, consumer, a.output, stragglers=a.rejected)


def _start_live_sql(spark: SparkSession, consumer: Consumer, a: Arguments):
    return live_sql.run_live_sql(
        spark,
        consumer,
        read_lookup_tables(spark, a.lists),
        a.question,
        _build_store(a),
        a.lateness,
    )


def _build_archive(spark: SparkSession, a: Arguments) -> AvroArchive:
    return AvroArchive(spark, a.archive, a.feed_name)


def _run_cold(spark: SparkSession, a: Arguments) -> None:
    cold.run_cold(
        spark, a.archive, a.hour, a.subscribers, a.offers, a.output, a.feed_name
    )


def _run_backfill(spark: SparkSession, a: Arguments) -> None:
    lookups = read_lookup_table(
        spark, a.subscribers, SUBSCRIBERS_SCHEMA
    ), read_lookup_table(spark, a.offers, OFFERS_SCHEMA)
    cold.backfill(_build_archive(spark, a), *lookups, a.output, a.span)


def _run_sql(spark: SparkSession, a: Arguments) -> None:
    _write_or_show(
        analyst.run_query(
            spark,
            _build_archive(spark, a),
            read_lookup_tables(spark, a.lists),
            a.question,
        ),
        a.output,
    )


def _run_warehouse(spark: SparkSession, a: Arguments) -> None:
    for hour in warehouse.load_warehouse(spark, a.published, a.output):
        print(f"loaded {hour.isoformat()}")


def _run_star(spark: SparkSession, a: Arguments) -> None:
    lookups = read_lookup_tables(spark, a.lists)
    for hour in StarSchema(spark, a.output).load(
        a.hourly, lookups.subscribers, lookups.websites
    ):
        print(f"loaded {hour.isoformat()}")


def _run_merge(spark: SparkSession, a: Arguments) -> None:
    subscriber_table = subscriber_list.SubscriberTable(spark, a.output)
    subscriber_table.start_from(
        read_lookup_table(spark, a.subscribers, SUBSCRIBERS_SCHEMA)
    )
    subscriber_table.merge(spark.read.parquet(a.changes))


def _run_store_history(spark: SparkSession, a: Arguments) -> None:
    erasure.store_history(spark.read.parquet(a.records), a.history)


def _run_erase(spark: SparkSession, a: Arguments) -> None:
    _write_or_show(
        erasure.erase_numbers(
            get_closed_numbers(spark.read.parquet(a.changes)), a.history
        ),
        a.output,
    )


def _run_publish_plans(spark: SparkSession, a: Arguments) -> None:
    print(
        f"published version {plan_traffic.publish_plans(read_lookup_table(spark, a.subscribers, SUBSCRIBERS_SCHEMA), a.plans)}"
    )


def _run_train_fraud(spark: SparkSession, a: Arguments) -> None:
    fraud_scores.train_live_model(
        *read_tables(spark, a.data, "cdr_history", "fraud_cases"), a.model
    )


def _run_daily(spark: SparkSession, a: Arguments) -> None:
    daily.roll_up_days(spark, a.hourly, a.output, a.days)


def _run_query(spark: SparkSession, a: Arguments) -> None:
    _write_or_show(discover_queries()[a.name](spark, a.data), a.output)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)
