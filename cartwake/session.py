"""SparkSession setup and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A single user or session can account for a third of a log, so splitting the skewed join
    # partition is always worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet keeps no statistics for the legacy INT96 type, so time filters couldn't skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The plan description is regenerated after every stage, which adds up across micro-batches.
    "spark.sql.ui.explainMode": "simple",
    # An isolated stream has its own class loader, which forces all generated code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_DEFAULTS = {
    # On a local disk, the default checkpoint file manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Counters per user, day and ad exceed executor heap memory. Local sessions still keep state on the
# heap, because open RocksDB instances can crash the JVM during shutdown.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def build_session(
    app_name: str = "cartwake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and the launch config override the defaults above."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One batch of the live app has more generated classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = SQL_DEFAULTS | (
        LOCAL_DEFAULTS | shuffle_conf if is_local(spark) else CLUSTER_DEFAULTS
    )
    launch_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not launch_conf.contains(name):
            spark.conf.set(name, value)
    return spark
