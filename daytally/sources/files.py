"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it recursively on exit."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file. Dates are serialized as ISO strings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent_dir, _, filename = path.rpartition("/")
    _, temp_path = _get_fs_and_path(
        spark, f"{parent_dir}/_{filename}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
