"""Create a Spark session and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings do not affect results. Keep adaptive query execution enabled, since skew joins rely on it.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, get_target_parallelism(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses every core. Clusters may scale up, so they use the configured count."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else configured
    )


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent `actions` in a thread pool so that their Spark jobs share the cluster.

    The jobs inherit the caller's job group and scheduler pool, so cancelling the job group also cancels them.
    """
    spark = SparkSession.active()
    # Each wrapper gets its own copy of the caller's local properties; threads must not share a copy.
    wrapped = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, action) for action in wrapped]
        return [future.result() for future in futures]


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `action` to each item using `run_concurrently` and return the results keyed by item."""
    calls = {item: partial(action, item) for item in items}
    return dict(zip(calls, run_concurrently(*calls.values())))
