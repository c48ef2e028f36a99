"""Helpers for small marker files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system, as opposed to HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def absolute_local_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of a local path, without the URI scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def permission_mask(spark: SparkSession) -> int:
    """Return the umask that Spark applies to new files and directories."""
    fs_permission = getattr(spark._jvm, "org.apache.hadoop.fs.permission.FsPermission")
    return fs_permission.getUMask(spark._jsc.hadoopConfiguration()).toShort()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolved through any mount table."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a directory's immediate children, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def count_entries(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return len(fs.listStatus(hadoop_path))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry in a small directory to its modification time, in epoch seconds on the file system's clock."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(hadoop_path)
    }


def supports_unicode_names(spark: SparkSession, path: str) -> bool:
    """Return False only for a local path under a non-UTF-8 locale, where the JVM corrupts non-ASCII file names."""
    java_system = getattr(spark._jvm, "java.lang.System")
    return java_system.getProperty("sun.jnu.encoding") == "UTF-8" or not is_local_path(
        spark, path
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def marker_file(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a unique empty file in ``folder``, yield its name and delete it on exit."""
    name = uuid.uuid4().hex
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
    fs.create(hadoop_path).close()
    try:
        yield name
    finally:
        fs.delete(hadoop_path, False)


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, unique directory under ``parent``. It is deleted on success and kept if the block raises."""
    temp_dir = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)
