"""Schema drift report: the JSON keys and value types that towers send, including those the record schema drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    substr,
    transform,
    when,
)

from celltally.operators.copies import deduplicate_messages
from celltally.operators.decode import (
    body_to_text,
    prevent_inlining,
    repartition_for_decoding,
)
from celltally.schemas import RECORD_SCHEMA
from celltally.sources.tables import read_table

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_marked_entries(json_text: Column) -> Column:
    """Parse a JSON object's top-level entries into a string map, prefixing every key and string value with a marker.

    Parsing as strings conflates 7 and "7", and parsing as a variant conflates 7 and 7.0. The marker avoids both.
    """
    marked_json = regexp_replace(json_text, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    return from_json(marked_json, "map<string, string>", _STRICT_JSON_OPTIONS)


def _infer_json_type(value: Column) -> Column:
    json_type = when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.when(value.rlike("^-?[0-9]+$"), "integer").otherwise("decimal")


def profile_json_fields(feed: DataFrame) -> DataFrame:
    """Return message counts, sender counts and first and last seen times for each top-level key and JSON type.

    Bodies share only a few distinct schemas, so messages are aggregated by schema before the keys are exploded.
    """
    bodies = body_to_text(repartition_for_decoding(feed))
    parsed = bodies.withColumn(
        "entries", prevent_inlining(_parse_marked_entries(col("json")))
    )
    schema_counts = (
        deduplicate_messages(
            parsed,
            "partitionkey",
            "enqueuedtime",
            map_keys("entries").alias("keys"),
            transform(map_values("entries"), _infer_json_type).alias("types"),
        )
        .groupBy("keys", "types", "partitionkey")
        .agg(
            count("*").alias("messages"),
            F.min("enqueuedtime").alias("first_seen"),
            F.max("enqueuedtime").alias("last_seen"),
        )
    )
    json_key = substr("key", lit(len(_STRING_MARKER) + 1))
    return (
        schema_counts.withColumn("key", explode(array_distinct("keys")))
        .groupBy(
            json_key.alias("json_key"),
            expr("element_at(types, int(array_position(keys, key)))").alias(
                "json_type"
            ),
            json_key.isin(RECORD_SCHEMA.names).alias("in_schema"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("partitionkey").alias("senders"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `profile_json_fields` on the data in `data_dir`."""
    return profile_json_fields(read_table(spark, data_dir, "cdr_feed"))
