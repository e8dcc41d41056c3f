"""Readers for manually maintained lookup tables, stored as multi-line JSON with one array of objects per file."""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from celltally.operators.enrich import LookupTables
from celltally.operators.layout import conform_to_schema
from celltally.schemas import TEXT
from celltally.session import configure
from celltally.sources.tables import TABLE_SCHEMAS
from celltally.storage import Storage, materialize

# The path to a lookup table's JSON, or an already loaded DataFrame.
LookupSource = str | DataFrame


def read_lookup_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a lookup table from a JSON file or directory. Each file is read by one task, so split large tables.

    With a schema, field names match case-insensitively and values are read as strings before casting, so an unquoted
    phone number is preserved as written. Without one, the schema is inferred.

    Billing with an incomplete lookup table would go unnoticed, so the job fails on malformed JSON, on a non-empty
    table missing its key (the schema's first column), and on values that can't be cast to their column's type.
    """
    reader = configure(spark).read.options(multiLine=True, mode="FAILFAST")
    if schema is None:
        return reader.json(path)
    df = reader.option("primitivesAsString", True).json(path)
    inferred_types = {field.name.lower(): field.dataType for field in df.schema}
    if schema.names[0].lower() not in inferred_types and not df.isEmpty():
        raise ValueError(
            f"the list at {path} has no {schema.names[0]}, only {df.columns}"
        )
    present_fields = [field for field in schema if field.name.lower() in inferred_types]
    if nested_columns := [
        field.name
        for field in present_fields
        if inferred_types[field.name.lower()] != TEXT
    ]:
        raise ValueError(
            f"the list at {path} has arrays or objects for {nested_columns}"
        )
    return conform_to_schema(
        df,
        schema,
        {
            field.name: _cast_or_fail(field, path)
            for field in present_fields
            if field.dataType != TEXT
        },
    )


def _cast_or_fail(field: StructField, path: str) -> Column:
    raw_value = col(field.name)
    error_message = concat(
        lit(f"the list at {path} has a {field.name} that isn't a number: "), raw_value
    )
    return when(
        raw_value.isNotNull(),
        coalesce(raw_value.try_cast(field.dataType), raise_error(error_message)),
    )


def load_lookup_table(
    spark: SparkSession, source: LookupSource, schema: StructType
) -> DataFrame:
    """Read a lookup table from a path, or return `source` unchanged if it is already a DataFrame."""
    return (
        read_lookup_table(spark, source, schema) if isinstance(source, str) else source
    )


def materialize_lookup_table(
    spark: SparkSession,
    source: LookupSource,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    base_dir: str,
) -> DataFrame:
    """Transform a lookup table and materialize it as Parquet to avoid recomputing it in every micro-batch.

    Later runs reuse the result as long as the source files are unchanged.
    """
    if not isinstance(source, str):
        return materialize(transform(source), base_dir)
    storage = Storage(spark)
    fingerprint = sha256(
        repr(storage.glob(source) + storage.glob(f"{source}/*")).encode()
    ).hexdigest()[:16]
    if storage.exists(folder := f"{base_dir}/list-{fingerprint}"):
        return spark.read.parquet(folder)
    lookup_df = transform(read_lookup_table(spark, source, schema))
    with storage.staging(base_dir) as staging_dir:
        lookup_df.write.parquet(staging_dir)
        storage.publish(staging_dir, folder)
    return spark.read.schema(lookup_df.schema).parquet(folder)


def read_lookup_tables(spark: SparkSession, folder: str) -> LookupTables:
    """Read `towers.json`, `subscribers.json`, `websites.json` and `offers.json` from `folder`."""
    return LookupTables(
        *(
            read_lookup_table(spark, f"{folder}/{name}.json", TABLE_SCHEMAS[name])
            for name in LookupTables._fields
        )
    )
