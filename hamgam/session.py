"""SparkSession configuration and helpers for parallel actions and DataFrame creation."""

import json
import operator
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Our plans have thousands of expressions, and capturing a call site for each doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches share many stages; these two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle. Spark detects skew by compressed
    # size, and rows that share a hot key compress far better than the rest.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Use a shuffled hash join, which avoids sorting, when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # The JVM won't JIT-compile larger methods, so a stage that has one is faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let identical stages share compiled code regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state keeps one row per key indefinitely, which would not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
MAX_CONCURRENT_ACTIONS = 10


def build_session(
    app_name: str = "hamgam", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session; master, memory and `spark.checkpoint.dir` come from spark-submit or from `settings`."""
    return tune_session(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def tune_session(
    spark: SparkSession, preferred_settings: dict[str, str] = PREFERRED_SETTINGS
) -> SparkSession:
    """Apply the preferred settings without overriding explicitly configured values."""
    for key, value in preferred_settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_in_parallel(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results preserve the order of `items`. Threads inherit the caller's job group and tags, so
    cancelling the caller cancels all of the actions.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument actions concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, operator.call, actions)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as configuration, without using a Python worker."""
    parsed_rows = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
