"""Helpers for tasks to read and write Arrow files on storage shared across the cluster."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_LOCAL_FILE_SCHEME = "file:"


def distribute_folder(spark: SparkSession, folder: str) -> None:
    """Distribute a fully written folder to all executors, unless it is on a shared mount."""
    if not folder.startswith(_LOCAL_FILE_SCHEME):
        spark.sparkContext.addFile(folder, recursive=True)


def resolve_local_folder(folder: str) -> str:
    """Return a distributed folder's executor-local path. Spark stores downloads by basename."""
    is_mounted = folder.startswith(_LOCAL_FILE_SCHEME)
    local_path = (
        folder.removeprefix(_LOCAL_FILE_SCHEME)
        if is_mounted
        else SparkFiles.get(posixpath.basename(folder))
    )
    if not os.path.isdir(local_path):
        raise FileNotFoundError(f"this executor cannot see {folder}")
    return local_path


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so readers never see partial output, even if the task is retried."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder, filename = posixpath.split(fs_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        yield sink
    filesystem.move(temp_path, fs_path)


def write_table(path: str, table: pa.Table) -> None:
    """Write a table as an uncompressed Arrow file."""
    with new_file(path) as sink, pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)


def memory_map_table(path: str) -> pa.Table:
    """Memory-map an Arrow file as a zero-copy table. The filesystem must support mmap."""
    with pa.memory_map(path) as source:
        return pa.ipc.open_file(source).read_all()


class SpilledTable:
    """A table spilled to a uniquely named file, which can be read back only once."""

    def __init__(self, folder: str, table: pa.Table) -> None:
        self._path = f"{folder}/{uuid.uuid4().hex}.arrow"
        write_table(self._path, table)

    def take(self) -> pa.Table:
        """Read the table and delete its spill file."""
        filesystem, fs_path = _resolve_filesystem(self._path)
        with filesystem.open_input_file(fs_path) as source:
            table = pa.ipc.open_file(source).read_all()
        filesystem.delete_file(fs_path)
        return table


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(_LOCAL_FILE_SCHEME):
        return fs.LocalFileSystem(), path.removeprefix(_LOCAL_FILE_SCHEME)
    return fs.FileSystem.from_uri(path)
