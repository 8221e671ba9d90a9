"""Utilities for directories and small files on any Hadoop-compatible file system.

The library writes only to directories allocated by ``new_dir_path``, and ``release`` deletes only those allocated
by the current process. No argument, setting or stored path can therefore cause it to delete anything else.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadcheck.functions.names import generate_unique_id

# Directories allocated by this process, keyed by their unique base name.
_own_folders: dict[str, str] = {}


def new_dir_path(parent_dir: str, label: str) -> str:
    """Allocate a unique subdirectory path that no previous attempt can have written to."""
    if re.search(r"[*?{}\[\]\\]", parent_dir):
        raise ValueError(
            f"Spark would read {parent_dir!r} as a pattern, not as a folder"
        )
    dir_name = generate_unique_id(label)
    _own_folders[dir_name] = f"{parent_dir.rstrip('/')}/{dir_name}"
    return _own_folders[dir_name]


def release(spark: SparkSession, folder: str, partition: Sequence[str] = ()) -> bool:
    """Delete a directory allocated by this process and return ``True``. For any other, do nothing and return ``False``.

    If ``partition`` path segments such as ``["day=3"]`` are given, only that partition is deleted.
    """
    owned_dir = _own_folders.get(base_name(folder))
    if owned_dir is None or not all(
        re.fullmatch("[^/=]+=[^/]*", segment) for segment in partition
    ):
        return False
    fs, path = _get_fs_and_path(spark, "/".join([owned_dir, *partition]))
    if not fs.delete(path, True) and fs.exists(path):
        raise OSError(f"{owned_dir} could not be removed")
    if not partition:
        _own_folders.pop(base_name(folder), None)
    return True


def base_name(location: str) -> str:
    """Return the last segment of a path."""
    return location.rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern such as ``*/*.json``."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def get_last_modified_time(spark: SparkSession, location: str) -> float:
    """Return the latest modification time of any file at or under a path in epoch seconds, or 0 if there is none."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return 0.0
    files = fs.listFiles(path, True)
    latest_mtime_ms = 0
    while files.hasNext():
        latest_mtime_ms = max(latest_mtime_ms, files.next().getModificationTime())
    return latest_mtime_ms / 1000


def read_json(spark: SparkSession, file: str):
    """Read a small JSON file, or return ``None`` if it does not exist."""
    fs, path = _get_fs_and_path(spark, file)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, file: str, value) -> None:
    """Atomically create a small JSON file. Raises ``FileExistsError`` if it already exists."""
    fs, path = _get_fs_and_path(spark, file)
    if fs.exists(path):
        raise FileExistsError(file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise FileExistsError(file)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
