"""Spark session setup and recommended settings for these jobs."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results; the library also runs on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Names compress well and are expensive to process, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Parquet skips pages by individual value for IN lists up to this size, and by range above it.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-key streaming state never expires, so store it on disk rather than on the heap. Leave
    # changelog checkpointing off: in Spark 4.1.2 it makes an interrupted task fail all its retries.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the running session or start one; `settings` override the recommended ones."""
    builder = SparkSession.builder.appName("rosterlink")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def compute_partitions(spark: SparkSession, needed: int | None = None) -> int:
    """Return a partition count for small shuffles that feed compute-intensive stages.

    AQE sizes tasks by bytes and would coalesce these partitions; an explicit count prevents that.
    Uses the session's shuffle partition count, capped at `needed`, but never below the core count.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = configured if needed is None else min(configured, needed)
    return max(spark.sparkContext.defaultParallelism, num_partitions)


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Copy the session with a new shuffle partition count, leaving the original unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return new_session


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** (" kmgtp".index(unit or " "))
