"""Helpers for folders and small files on the cluster's shared file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. A local session without one gets a folder that goes with it."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"file:{tempfile.mkdtemp(prefix='quaymart-')}"
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name() -> str:
    """Return a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, for jobs with no explicit output location."""
    return f"{get_shared_folder(spark)}/quaymart/{prefix}-{generate_unique_name()}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    path = run_folder(spark, prefix)
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary folder under the shared folder, deleted when the context exits."""
    path = temporary_folder(spark, prefix)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Only use this on folders the caller created in the current run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(
        spark, path, json.dumps(document, ensure_ascii=False, indent=2).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
