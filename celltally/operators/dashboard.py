"""Build and parse the payloads that the live dashboard receives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from celltally.functions.geo import format_coordinate
from celltally.functions.times import format_iso_millis
from celltally.operators.enrich import with_towers
from celltally.operators.layout import conform_to_schema
from celltally.schemas import DASHBOARD_ROW_SCHEMA


def build_dashboard_rows(records: DataFrame, towers: DataFrame) -> DataFrame:
    """Build a dashboard row per record and matching tower row. The IMEI is redacted so it never leaves the cluster."""
    values = {
        "eventDate": format_iso_millis("eventDate"),
        "towername": col("Name"),
        "toweraddress": col("Address"),
        "towercity": col("City"),
        "towerlongitude": format_coordinate("Longitude"),
        "towerlatitude": format_coordinate("Latitude"),
        "imei": lit(""),
    }
    return conform_to_schema(with_towers(records, towers), DASHBOARD_ROW_SCHEMA, values)


def serialize_payloads(rows: DataFrame) -> DataFrame:
    """Serialize each row to a `payload`: a JSON array of one object, including null fields."""
    return rows.select(
        to_json(array(struct("*")), {"ignoreNullFields": "false"}).alias("payload")
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse the `payload` column into dashboard rows, as a receiver would."""
    return payloads.select(
        inline(from_json("payload", ArrayType(DASHBOARD_ROW_SCHEMA)))
    )


def compute_delivery_totals(rows: DataFrame) -> DataFrame:
    """Compute control totals per tower for received rows, deduplicating first because delivery is at-least-once."""
    return (
        rows.distinct()
        .groupBy("towerid", "towername")
        .agg(count("*").alias("payloads"), F.sum("bytes").alias("total_bytes"))
    )
