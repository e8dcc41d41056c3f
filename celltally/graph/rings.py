"""Find groups of numbers connected by shared devices, as in SIM-box fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from celltally.functions.records import has_device, is_non_empty, sum_or_zero
from celltally.graph.components import find_connected_components
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table
from celltally.storage import StagingTables, materialize


def find_rings(history: DataFrame) -> DataFrame:
    """Return numbers linked by shared devices, directly or transitively, with their ring's smallest number and size.

    Each user of a device is linked only to that device's smallest number, which avoids all-pairs edges.
    """
    valid_records = history.filter(is_non_empty("fromnumber") & has_device())
    with StagingTables(history.sparkSession) as staging:
        device_users = staging.write(
            valid_records.select("fromnumber", "imei").distinct()
        )
        devices = device_users.groupBy("imei").agg(
            F.min("fromnumber").alias("owner"), count("*").alias("users")
        )
        edges = join_lookup(
            device_users, devices.filter(col("users") > 1), "imei", "inner"
        ).filter("fromnumber != owner")
        components = find_connected_components(
            edges.select("fromnumber", "owner").toDF("high", "low"), staging
        )
        members = components.union(components.select("low", "low").distinct()).toDF(
            "fromnumber", "ring"
        )
        device_counts = devices.groupBy(col("owner").alias("fromnumber")).agg(
            count("*").alias("devices")
        )
        ring_sizes = (
            join_lookup(members, device_counts, "fromnumber")
            .groupBy("ring")
            .agg(
                count("*").alias("ring_numbers"),
                sum_or_zero("devices").alias("ring_devices"),
            )
        )
        return materialize(
            join_lookup(members, ring_sizes, "ring").select(
                "fromnumber", "ring", "ring_numbers", "ring_devices"
            )
        )


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_rings` on the CDR history in `data_dir`."""
    return find_rings(read_table(spark, data_dir, "cdr_history"))
