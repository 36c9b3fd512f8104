"""Spark session configuration, and helpers for inspecting query plans and running actions."""

import contextvars
import functools
import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Result = TypeVar("Result")

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for `df`. It is exact for file scans and overestimates after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def plan_fingerprint(df: DataFrame) -> int:
    """Return the semantic hash of the optimized plan, which is equal for DataFrames with equivalent plans."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes. It is negative if broadcasting is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a finished job's observed metrics, or an empty dict if Spark pruned the step because of empty input."""
    return observation.get if observation._jo.getRow().size() else {}


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in the order of `actions`. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]


def memoize_action(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs `action` on first use and caches its result."""
    lock = threading.Lock()
    cached_action = functools.cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata, built in the JVM to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
