"""SparkSession configuration that the jobs depend on."""

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_DEFAULTS = {
    # Optimize skewed joins even if it adds a shuffle: one phone number can account for a third of all records.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For the same reason, merge session windows locally before a hot key's records are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Use RocksDB because per-subscriber state is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_DEFAULTS = {
    # The default checkpoint file manager spawns several shell processes for every file it renames on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply defaults for tuning settings that the deployment has left unset.

    Hours, days and formatted timestamps are all UTC, so every source calls this before reading.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults = {
            **_DEFAULTS,
            **_LOCAL_DEFAULTS,
            "spark.sql.shuffle.partitions": str(cores),
        }
    else:
        defaults = {
            **_DEFAULTS,
            "spark.sql.shuffle.partitions": str(max(200, 3 * cores)),
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "celltally",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured SparkSession. Leave `master` unset under spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # With artifact isolation, every streaming query gets its own class loader and recompiles its generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())
