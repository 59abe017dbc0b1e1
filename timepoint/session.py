"""SparkSession setup and tuning defaults for the jobs.

These settings only affect performance, so any other session produces the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These only take effect at session startup. They reduce the fixed overhead of the jobs' many small steps.
STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

TUNING_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side's partitions are small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Transit data compresses so well that even a few megabytes are worth parallelizing across local cores.
LOCAL_TUNING_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_MAX_CONCURRENT_ACTIONS = 16


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps whose cost isn't proportional to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the tuning defaults."""
    builder = SparkSession.builder.appName("timepoint").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tuning_conf = dict(TUNING_CONF)
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        tuning_conf |= {**LOCAL_TUNING_CONF, "spark.sql.shuffle.partitions": str(cores)}
    existing_conf = spark.sparkContext.getConf()
    for name, value in tuning_conf.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def by_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless the session already sets it.

    The change is visible to other threads, so results must not depend on it.
    """
    if was_unset := spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core for readers opened in this block, instead of one per folder."""
    cores = spark.sparkContext.defaultParallelism
    return by_default(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
