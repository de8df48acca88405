"""Folder and small-file helpers for any Hadoop-compatible file system. Nothing here overwrites or deletes data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUMMARY_FILE = "_summary.json"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if the folder is missing."""
    file_system, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]`` if it is a file, otherwise the folder's non-hidden files sorted by name."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    if file_system.getFileStatus(hadoop_path).isFile():
        return [path]
    return [
        f"{path}/{name}"
        for name in list_names(spark, path)
        if not name.startswith(("_", "."))
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    require_absent(spark, target)
    file_system, hadoop_path = resolve_path(spark, target)
    if not file_system.rename(resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, which must not exist yet."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str, max_bytes: int = 16 * 2**20) -> str:
    """Read a small UTF-8 file. Files over ``max_bytes`` are rejected because the content is loaded on the driver."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``target`` if the block succeeds.

    A failure inside the block leaves only the staging path behind, so ``target`` is never partially written. Like
    Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    require_absent(spark, target)
    staging_path = f"{target.rstrip('/')}.draft-{uuid.uuid4().hex}"
    yield staging_path
    move(spark, staging_path, target)


def write_summary(spark: SparkSession, folder: str, summary: dict) -> None:
    """Atomically write a folder's summary metadata to a JSON sidecar file that data readers ignore."""
    with publishing(spark, f"{folder}/{_SUMMARY_FILE}") as staging_path:
        write_text(spark, staging_path, json.dumps(summary))


def read_summary(spark: SparkSession, folder: str) -> dict | None:
    """Return the metadata that :func:`write_summary` stored in ``folder``, or None if there is none."""
    path = f"{folder}/{_SUMMARY_FILE}"
    return json.loads(read_text(spark, path)) if exists(spark, path) else None
