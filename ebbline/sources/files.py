"""File listing and small-file I/O helpers for any Hadoop-compatible file system."""

import json
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a directory listing."""

    path: str
    name: str
    size: int
    is_folder: bool


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return (
        file_system.exists(jvm_path)
        and file_system.getFileStatus(jvm_path).isDirectory()
    )


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries sorted by name, skipping hidden ones as Spark's readers do."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    entries = []
    for status in file_system.listStatus(jvm_path):
        name = status.getPath().getName()
        is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        if not is_hidden:
            path = join_path(folder, name)
            entries.append(FileEntry(path, name, status.getLen(), status.isDirectory()))
    return sorted(entries, key=lambda entry: entry.name)


def data_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the part files in a folder, or the file itself if the path is a file."""
    if is_folder(spark, path):
        return [entry for entry in list_folder(spark, path) if not entry.is_folder]
    return [replace(entry, path=path) for entry in list_folder(spark, path)]


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 text file, stripping any byte order mark."""
    file_system, jvm_path = hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(file_system.open(jvm_path), "UTF-8")
    )
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    (file_system, source_path), (_, target_path) = hadoop_path(
        spark, source
    ), hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, serializing dates as ISO strings."""
    text = json.dumps(document, ensure_ascii=False, indent=2, default=str)
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """A stored document, or None if it is absent or its writer stopped halfway."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
