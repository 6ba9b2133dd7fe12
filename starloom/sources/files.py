"""Hadoop FileSystem helpers for small metadata files, such as commit records and saved definitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and readers resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def describe(spark: SparkSession, uris: Iterable[str]) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each file, listing each directory only once."""
    requested_paths = {unquote(uri) for uri in uris}
    file_stats = []
    for directory in {uri.rpartition("/")[0] for uri in requested_paths}:
        fs, hadoop_path = _get_filesystem_and_path(spark, directory)
        for status in fs.listStatus(hadoop_path):
            if (path := f"{directory}/{status.getPath().getName()}") in requested_paths:
                file_stats.append((path, status.getLen(), status.getModificationTime()))
    return sorted(file_stats)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(dst):
        raise FileExistsError(new_path)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {path} to {new_path}")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid4().hex}.draft")
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        # Skip the hidden checksum file, which would cause reads to fail after a manual edit.
        fs = fs.getRawFileSystem()
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    try:
        rename(spark, temp_path.toString(), path)
    except OSError:
        fs.delete(temp_path, False)
        raise


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory of ``parent``. Only that subdirectory is deleted when the application exits."""
    fs, temp_dir = _make_new_folder(spark, parent)
    fs.deleteOnExit(temp_dir)
    return temp_dir.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subdirectory of ``parent``. Only that subdirectory is deleted when the ``with`` block exits."""
    fs, temp_dir = _make_new_folder(spark, parent)
    try:
        yield temp_dir.toString()
    finally:
        fs.delete(temp_dir, True)


def remove_own_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories the caller named and created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def _make_new_folder(spark: SparkSession, parent: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/starloom-{uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path
