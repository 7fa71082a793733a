"""Helpers for small metadata files and folder listings on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in Spark's file listings."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted folder names directly under ``path``, or an empty list if it is missing."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file without overwriting, creating the target's parent folder if needed."""
    file_system, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a new JSON file atomically by renaming a temporary file."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.draft"
    file_system, hadoop_path = resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by `write_json`."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
