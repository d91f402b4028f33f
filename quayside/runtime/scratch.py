"""Materialise intermediate tables in the cluster's shared checkpoint directory.

Materialising a table truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics, so it is only broadcast when it is actually small.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.runtime.filesystem import resolve_path
from quayside.runtime.session import session_settings

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")

# A table's shuffle files are no longer needed once it has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. In local mode, fall back to the session's temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new folder below `spark.checkpoint.dir`."""
    path = f"{_shared_root(spark)}/quayside-{label}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Write out any results first."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_paths:
            filesystem, hadoop_path = resolve_path(spark, path)
            filesystem.delete(hadoop_path, True)


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back. `compression` defaults to the session's codec."""
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, label), compression
    )


def materialise_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialise `df` and also return an aggregate metric, such as a count, observed during the write."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, metric.alias("counted")), label
    )
    return materialised_df, observation.get["counted"]


def materialise_and_clean_up(
    spark: SparkSession, label: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `steps` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_read_back(steps(), path)
