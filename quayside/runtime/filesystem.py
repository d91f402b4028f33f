"""Metadata file and path utilities for any file system that Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified absolute path, including its file system scheme."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values of the `column=value` partitions under `path`, in ascending order."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(int(value) for name, _, value in name_parts if name == column)


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON metadata file, or return None if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Write a JSON value to a temporary file and rename it, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    filesystem, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), filesystem.getConf()
    )
    file_context.rename(temp_path, hadoop_path, rename_options)


def require_disjoint_paths(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise ValueError if a target equals, contains or is inside `source`, as writing it would corrupt `source`."""

    def normalise_dir(path: str) -> str:
        return qualify_path(spark, path).rstrip("/") + "/"

    source_dir = normalise_dir(source)
    for target in targets:
        target_dir = normalise_dir(target)
        if target_dir.startswith(source_dir) or source_dir.startswith(target_dir):
            raise ValueError(f"{target} overlaps {source}, which must stay as it is")
