"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import os
from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CHUNK_BYTES = 1 << 20


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, independent of the working directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def total_size(spark: SparkSession, paths: list[str]) -> int:
    """Return the total size of the given files and folders in bytes."""
    resolved_paths = (get_filesystem_and_path(spark, path) for path in paths)
    return sum(fs.getContentSummary(path).getLength() for fs, path in resolved_paths)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, path = get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, atomically if the file system supports it. The target must not exist."""
    (fs, source_path), (_, target_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in the current run."""
    fs, path = get_filesystem_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def read_chunks(spark: SparkSession, path: str) -> Iterator[bytes]:
    """Stream a file of any size in 1 MiB chunks."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        while chunk := stream.readNBytes(_CHUNK_BYTES):
            yield bytes(chunk)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    return b"".join(read_chunks(spark, path)).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file; raise ``FileExistsError`` if it already exists."""
    fs, target_path = get_filesystem_and_path(spark, path)
    _, temp_path = get_filesystem_and_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename overwrites the target, so concurrent writers could both succeed. A hard link fails instead.
            os.link(
                *(
                    fs.makeQualified(hadoop_path).toUri().getPath()
                    for hadoop_path in (temp_path, target_path)
                )
            )
        elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)
