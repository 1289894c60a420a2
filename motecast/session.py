"""SparkSession setup and execution helpers."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Lookups of up to this many keys are pushed down to Parquet as an IN filter, which skips non-matching pages.
MAX_LOOKUP_KEYS = 500

# Results do not depend on these settings, or on the session time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full run generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_LOOKUP_KEYS),
    # Streaming state can hold a row per device, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("motecast").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, executing tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core.

    Spark's default of 200 is intended for clusters, so it is ignored in local mode.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return num_cores
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), num_cores)


@contextmanager
def pinned_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count from ``get_shuffle_partitions``, unless already configured.

    A streaming query fixes its state partition count on first start and cannot coalesce small partitions.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
