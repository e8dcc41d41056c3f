"""Expose DataFrames to Spark SQL as temporary views."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from celltally.operators.decode import decode_records
from celltally.schemas import RECORD_SCHEMA, build_schema


def register_views(**views: DataFrame) -> None:
    """Register each batch or streaming DataFrame as a temporary view named after its keyword argument."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def query_messages(
    query: str,
    messages: DataFrame,
    keep: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL query against the `records` view, parsing only the fields that it uses.

    The view is `transform` applied to the decoded messages, including the envelope columns in `keep`; `needs` lists
    the fields that `transform` reads. Spark can't prune columns through the decoder, so the query is first planned
    against an empty table with the same schema to find out which fields it scans. The view is then registered again
    with all fields for later queries.
    """
    spark = messages.sparkSession
    register_views(
        records=transform(
            spark.read.schema(
                build_schema(messages.select(*keep).schema, RECORD_SCHEMA)
            ).parquet()
        )
    )
    (plan,) = spark.sql(f"EXPLAIN FORMATTED {query}").first()
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    required_fields = [
        name
        for name in RECORD_SCHEMA.names
        if name in needs or f"{name}:" in read_schemas
    ]
    # If the query can't be planned, expose all fields so that its error points to the query, not to a pruned column.
    register_views(
        records=transform(
            decode_records(
                messages,
                (required_fields or RECORD_SCHEMA.names[:1]) if read_schemas else None,
                keep,
            )
        )
    )
    result = spark.sql(query)
    register_views(records=transform(decode_records(messages, keep=keep)))
    return result
