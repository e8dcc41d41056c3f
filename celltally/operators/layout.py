"""Conform DataFrames to the schemas of their target tables and stores."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from celltally.functions.times import (
    hour_holding,
    hour_key,
    hour_path,
    extract_hour_columns,
)


def conform_to_schema(
    df: DataFrame, schema: StructType, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast the columns of `schema`, from `overrides`, then `df` (case-insensitive), defaulting to null."""
    existing_cols = {name.lower() for name in df.columns}

    def resolve_column(name: str) -> Column:
        if overrides and name in overrides:
            return overrides[name]
        return col(name) if name.lower() in existing_cols else lit(None)

    return df.select(
        *(
            resolve_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def with_run_hour(df: DataFrame, run_time: datetime | str) -> DataFrame:
    """Prepend Year, Month, Day and Hour columns derived from `run_time`."""
    return df.select(*extract_hour_columns(lit(hour_holding(run_time))), "*")


def with_hour_keys(df: DataFrame, time_col: str) -> DataFrame:
    """Add the hourly file key, folder path, and Year, Month, Day and Hour columns derived from `time_col`."""
    return df.select(
        "*",
        hour_key(time_col).alias("hour_key"),
        hour_path(time_col).alias("hour_path"),
        *extract_hour_columns(time_col)
    )
