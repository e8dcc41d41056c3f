"""Data volume by site and by service type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from celltally.functions.records import (
    DATA,
    has_time,
    is_billing_type,
    caller_or_null,
    sum_or_zero,
)
from celltally.operators.copies import deduplicate_records
from celltally.operators.enrich import get_min_value_per_key, get_tower_cities
from celltally.operators.skew import join_lookup, join_group_totals
from celltally.sources.tables import read_table, read_tables
from celltally.storage import truncate_lineage

TCP, UDP = 6, 17

# The IP protocols and port of each service that is reported separately.
SERVICES = {
    "https": ((TCP,), 443),
    "quic": ((UDP,), 443),
    "http": ((TCP,), 80),
    "dns": ((TCP, UDP), 53),
}


def _filter_data_transfers(history: DataFrame) -> DataFrame:
    return history.filter(is_billing_type(DATA) & (col("bytes") > 0))


def rank_sites(
    history: DataFrame, towers: DataFrame, websites: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` sites by data volume per city and day, with their share of that city's volume."""
    records = deduplicate_records(
        _filter_data_transfers(history).filter(has_time() & col("uri").isNotNull()),
        to_date("eventdate").alias("event_day"),
        "towerid",
        "uri",
        "fromnumber",
        "bytes",
    )
    group_keys = ["event_day", "city"]
    site_totals = truncate_lineage(
        join_lookup(records, get_tower_cities(towers), "towerid")
        .groupBy(*group_keys, "uri")
        .agg(
            F.sum("bytes").alias("total_bytes"),
            count_distinct(caller_or_null()).alias("users"),
        )
    )
    # Compute only the rank over this window, so Spark can limit each task to its top N rows before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("total_bytes"), "uri")
    )
    top_sites = site_totals.withColumn("site_rank", rank).filter(
        col("site_rank") <= top_n
    )
    city_totals = site_totals.groupBy(*group_keys).agg(
        F.sum("total_bytes").alias("city_bytes")
    )
    return join_lookup(
        join_group_totals(top_sites, city_totals, group_keys),
        get_min_value_per_key(websites, "uri", "sitename"),
        "uri",
    ).select(
        *group_keys,
        "site_rank",
        "uri",
        "sitename",
        "total_bytes",
        "users",
        (col("total_bytes") / col("city_bytes")).alias("share"),
    )


def aggregate_volume_by_service(history: DataFrame) -> DataFrame:
    """Aggregate each tower's bytes by service, and find the port with the most unclassified traffic."""
    service_cases = (
        when(col("protocol").isin(*protocols) & (col("port") == port), name)
        for name, (protocols, port) in SERVICES.items()
    )
    port_totals = (
        deduplicate_records(
            _filter_data_transfers(history), "towerid", "protocol", "port", "bytes"
        )
        .groupBy(
            "towerid", coalesce(*service_cases, lit("other")).alias("service"), "port"
        )
        .agg(F.sum("bytes").alias("bytes"))
    )
    service, volume = col("service"), col("bytes")
    other_port_sort_key = when(
        (service == "other") & col("port").isNotNull(), struct(-volume, "port")
    )
    return port_totals.groupBy("towerid").agg(
        *(
            sum_or_zero(when(service == name, volume)).alias(f"{name}_bytes")
            for name in (*SERVICES, "other")
        ),
        F.sum(volume).alias("total_bytes"),
        F.min(other_port_sort_key)["port"].alias("top_other_port"),
    )


def top_sites_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_sites` on the tables in `data_dir`."""
    return rank_sites(
        *read_tables(spark, data_dir, "cdr_history", "towers", "websites")
    )


def protocol_port_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `aggregate_volume_by_service` on the CDR history in `data_dir`."""
    return aggregate_volume_by_service(read_table(spark, data_dir, "cdr_history"))
