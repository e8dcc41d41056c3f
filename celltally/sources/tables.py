"""Readers for a data directory, which holds one Parquet file or directory per table, named `<table>.parquet`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from celltally import schemas
from celltally.schemas import LONG, TEXT, build_schema
from celltally.session import configure

TABLE_SCHEMAS = {
    "cdr_feed": schemas.MESSAGE_SCHEMA,
    "cdr_capture": build_schema(schemas.ARCHIVED_MESSAGE_SCHEMA, filepath=TEXT),
    "cdr_history": build_schema(
        build_schema(recordid=LONG), schemas.STORED_RECORD_SCHEMA
    ),
    "cdr_recent": build_schema(
        build_schema(recordid=LONG), schemas.STORED_RECORD_SCHEMA
    ),
    "subscribers": schemas.SUBSCRIBERS_SCHEMA,
    "subscriber_changes": schemas.SUBSCRIBER_CHANGES_SCHEMA,
    "fraud_cases": schemas.FRAUD_CASES_SCHEMA,
    "towers": schemas.TOWERS_SCHEMA,
    "websites": schemas.WEBSITES_SCHEMA,
    "offers": schemas.OFFERS_SCHEMA,
}

# Default date range for calendar reports and models: four weeks starting on a Monday. Models are trained on the
# first three weeks and evaluated on the last. Event times outside this range are clock errors.
HISTORY_START = datetime(2018, 12, 31, tzinfo=UTC)
HISTORY_WEEKS = 4
TRAINING_CUTOFF = datetime(2019, 1, 21, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
