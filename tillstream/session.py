"""Spark session configuration and concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STREAMING = "org.apache.spark.sql.execution.streaming"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes planning much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Five streams, or one refresh, exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
DEFAULTS = {
    # Unlike INT96, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hot-key rows compress well, so a skewed partition's byte size understates its processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile methods above this size, which decoding wide rows can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
CLUSTER_DEFAULTS = {
    # Use RocksDB because streaming state may exceed the executor heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_DEFAULTS = {
    # Local task overhead is low, so use all cores even to write small tables with many partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # In local mode, listing directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # The default manager spawns a shell process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding explicitly configured values."""
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        defaults = DEFAULTS | LOCAL_DEFAULTS | {_SHUFFLE_PARTITIONS: str(cores)}
    else:
        defaults = DEFAULTS | CLUSTER_DEFAULTS
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("tillstream")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `func` in one thread per item, so one job's straggler tasks don't idle the cluster."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
