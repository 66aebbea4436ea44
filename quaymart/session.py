"""Spark session setup for the CLI, plus settings and helpers for externally created sessions."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from quaymart.sources import storage

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wide rows produce generated methods that are too large to JIT-compile, so split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many similar queries, so reuse generated classes across queries and sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("quaymart")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Jobs that run Python on executors call this, so the package doesn't have to be installed on the cluster.
    """
    sc = spark.sparkContext
    with _ship_lock:
        package_dir = Path(__file__).parent
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{storage.temporary_folder(spark, 'code')}/{package_dir.name}_modules.zip"
        )
        storage.write_bytes(spark, path, archive.getvalue())
        sc.addPyFile(storage.to_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)
