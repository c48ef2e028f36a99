"""I/O helpers for tasks that stream custom file formats to and from storage shared by all executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from quotelake.settings import SettingError
from quotelake.sources import files

WRITE_BUFFER_BYTES = 2**20


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within that filesystem."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its fully qualified path, which resolves identically on every node.

    Raises ``SettingError`` if the directory is not empty, so outputs are never overwritten or mixed.
    """
    if any(files.entry_names(spark, output_dir)):
        raise SettingError(f"the output folder {output_dir} is not empty")
    files.make_dirs(spark, output_dir)
    return files.resolve_path(spark, output_dir)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def memory_map_file(path: str) -> pa.NativeFile:
    """Memory-map a local file for zero-copy reads, or open a remote file for range reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    )


@contextmanager
def published_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``path`` on success.

    A lost executor never leaves a partial file at the final path, and a retried task overwrites its earlier output.
    """
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir, file_name = posixpath.split(fs_path)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
