"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.session import map_concurrently, is_local_mode
from tiffin.sources.files import TemporaryFolder

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_or_create_run_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = TemporaryFolder(spark, checkpoint_dir)
        return _run_folders[run_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or otherwise on application exit."""
    return f"{_scope_folder.get() or _get_or_create_run_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate tables on exit so that they do not accumulate in long-running applications."""
    scope_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.discard()


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back using `spark`, which defaults to the DataFrame's own session.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics, so Spark never
    broadcasts it based on an estimate inherited from the upstream plan.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching the SQL `condition` during the write, avoiding a second scan."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) as rows")), label
    )
    return materialized_df, observation.get["rows"]


def materialize_all(**dfs_by_label: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return list(
        map_concurrently(
            lambda label: materialize(dfs_by_label[label], label), dfs_by_label
        ).values()
    )
