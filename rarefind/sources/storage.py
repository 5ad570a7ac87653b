"""Helpers for small JSON files and path listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import suppress
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a single JSON file. NaN is rejected because it is not valid JSON."""
    content = json.dumps(document, indent=2, allow_nan=False) + "\n"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_valid_json_files(spark: SparkSession, pattern: str) -> dict[str, Any]:
    """Read the JSON files matching a glob pattern into a dict keyed and sorted by path.

    Malformed files, such as partial writes left by a crash, are skipped.
    """
    documents = {}
    for path in glob_paths(spark, pattern):
        with suppress(json.JSONDecodeError):
            documents[path] = read_json(spark, path)
    return documents


def claim_checkpoint(spark: SparkSession, metadata: Any, path: str) -> None:
    """Record which run a checkpoint belongs to, raising if it already has different metadata."""
    existing_metadata = list(read_valid_json_files(spark, path).values())
    if not existing_metadata:
        write_json(spark, metadata, path)
    elif existing_metadata != [metadata]:
        raise ValueError(
            f"The progress noted in {path} belongs to other rows or other settings."
        )


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files of an RDD that this run checkpointed and no longer needs."""
    if rdd.isCheckpointed():
        fs, hadoop_path = resolve_hadoop_path(spark, rdd.getCheckpointFile())
        fs.delete(hadoop_path, True)
