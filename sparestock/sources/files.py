"""File utilities for any Hadoop-compatible file system."""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A directory entry with its modification time in epoch milliseconds."""

    name: str
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's direct, non-hidden children. Return an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = (
        FileEntry(status.getPath().getName(), status.getModificationTime())
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file``."""
    create_file(spark, folder, name, text.encode())


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a file atomically via a rename. Raise ``FileExistsError`` if it already exists."""
    file_system, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{folder}/_{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on randomly named folders the caller just created."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)
