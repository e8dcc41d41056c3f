"""Decode message bodies into typed records.

Decoding never drops a message. A body that isn't a single UTF-8 JSON object produces an all-null record. A missing
or wrongly typed field becomes null without affecting the other fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    from_json,
    try_validate_utf8,
)
from pyspark.sql.types import StructField, StructType

from celltally.functions.records import is_billing_type
from celltally.operators.skew import MIB, estimate_size_bytes
from celltally.schemas import RECORD_SCHEMA, TEXT, TIME

# Towers send timestamps as integer epoch seconds, ISO 8601 with a time zone, or space-separated (UTC by default).
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d(T{_TIME_OF_DAY_PATTERN}{_TIMEZONE_PATTERN}| {_TIME_OF_DAY_PATTERN}{_TIMEZONE_PATTERN}?)\z"
_MINUTE_TIMESTAMP_FORMAT = r"yyyy-MM-dd\'T\'HH:mmXXX"
_EPOCH_SECONDS_PATTERN = r"^-?\d{1,12}\z"

# Captures the text up to the next number outside a JSON string (group 1) and the number itself (group 2).
_NEXT_JSON_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'

_MIN_FILE_SPLIT_BYTES = 4 * MIB
_BYTES_PER_DECODE_TASK = MIB // 4


def estimate_decode_partitions(messages: DataFrame) -> int | None:
    """Return a target partition count if Spark's file splits would leave cores idle, otherwise None."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(messages)
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_DECODE_TASK)
    return (
        num_partitions
        if num_partitions > 1 and size_bytes < num_cores * _MIN_FILE_SPLIT_BYTES
        else None
    )


def repartition_for_decoding(messages: DataFrame) -> DataFrame:
    """Repartition a small batch of messages across the cores. Large inputs and streams are returned unchanged."""
    num_partitions = (
        None if messages.isStreaming else estimate_decode_partitions(messages)
    )
    return messages.repartition(num_partitions) if num_partitions else messages


def decode_utf8(body_col: str = "body") -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(body_col).cast("string"))


def body_to_text(messages: DataFrame) -> DataFrame:
    """Replace the binary `body` column with a decoded string column, `json`."""
    return messages.withColumn("json", decode_utf8()).drop("body")


def parse_records(json_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Replace the `json` string column with a parsed `record` struct."""
    raw_schema = StructType(
        [
            StructField(field.name, TEXT) if field.dataType == TIME else field
            for field in schema
        ]
    )
    validated_fields_sql = ", ".join(
        f"{_build_validation_sql(field)} AS `{field.name}`" for field in schema
    )
    return (
        json_df.withColumn(
            "sent",
            prevent_inlining(
                from_json("json", raw_schema, {"allowNonNumericNumbers": "false"})
            ),
        )
        .withColumn("record", prevent_inlining(expr(f"struct({validated_fields_sql})")))
        .drop("json", "sent")
    )


def prevent_inlining(column: Column) -> Column:
    """Wrap an expression in a generator so Spark doesn't inline it into every filter that references it."""
    return explode_outer(array(column))


def _build_validation_sql(field: StructField) -> str:
    """Build a SQL expression that nulls invalid values accepted by Spark's lenient JSON parser.

    Spark parses "2019" or "12:00" as a timestamp, coerces booleans, arrays and objects to strings, and reformats
    numbers like 1.50. The rare values whose JSON type is ambiguous are parsed again. That check is nested rather
    than combined with AND, because Spark would otherwise evaluate it on every row.
    """
    value = f"sent.`{field.name}`"
    is_unquoted = f"schema_of_variant(try_variant_get(try_parse_json(json), '$.{field.name}')) != 'STRING'"
    if field.dataType == TIME:
        return f"""CASE
            WHEN {value} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({value} AS TIMESTAMP)
            WHEN {value} RLIKE r'{_EPOCH_SECONDS_PATTERN}' THEN if({is_unquoted}, timestamp_seconds(bigint({value})), NULL)
            ELSE try_to_timestamp({value}, '{_MINUTE_TIMESTAMP_FORMAT}')
        END"""
    if field.dataType == TEXT:
        looks_like_json = f"startswith({value}, '{{') OR startswith({value}, '[') OR {value} IN ('true', 'false')"
        looks_like_number = f"contains({value}, '.') AND {value} < ':' OR {value} IN ('0', '\"Infinity\"', '\"-Infinity\"')"
        original_text = f"""get_json_object(regexp_replace(json, r'{_NEXT_JSON_NUMBER_PATTERN}', '$1"$2"'), '$.{field.name}')"""
        return f"""CASE
            WHEN {looks_like_json} THEN if({is_unquoted}, NULL, {value})
            WHEN {looks_like_number} THEN {original_text}
            ELSE {value}
        END"""
    return value


def flatten_records(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the `record` struct into columns, retaining only the envelope columns in `keep`."""
    return parsed.select(*keep, "record.*")


def decode_records(
    messages: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into one row: the envelope columns in `keep`, followed by the record fields.

    `fields` selects the record fields to parse (case-insensitive); the parser skips the rest.
    """
    fields_by_name = {field.name.lower(): field for field in RECORD_SCHEMA}
    schema = (
        RECORD_SCHEMA
        if fields is None
        else StructType([fields_by_name[name.lower()] for name in fields])
    )
    return flatten_records(
        parse_records(body_to_text(repartition_for_decoding(messages)), schema), keep
    )


def filter_by_billing_type(records: DataFrame, *billing_types: str) -> DataFrame:
    """Return the records whose billing type exactly matches one of `billing_types`."""
    return records.filter(is_billing_type(*billing_types))


def decode_records_of_type(
    messages: DataFrame,
    billing_type: str,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode only the records that exactly match `billing_type`; see `decode_records`.

    Parsing dominates a job's cost, so messages are pre-filtered. A body is only parsed if it contains the billing
    type literally or has an escape sequence that could encode it.
    """
    body_text = col("body").cast("string")
    candidates = messages.filter(
        body_text.contains(f'"{billing_type}"') | body_text.contains("\\")
    )
    required_fields = fields and list(
        dict.fromkeys([*map(str.lower, fields), "billingtype"])
    )
    return filter_by_billing_type(
        decode_records(candidates, required_fields, keep), billing_type
    )
