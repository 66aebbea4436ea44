"""Size checks that guard broadcasts and collects, and materialization to truncate lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from quaymart.sources import storage

Materializer = Callable[[DataFrame], DataFrame]

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


class TooManyRowsError(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark sizes `frame` within `spark.sql.autoBroadcastJoinThreshold`.

    No job runs. Spark assumes that filters and aggregates remove nothing and that joins multiply,
    so a small result of large inputs doesn't pass until it is `measured`.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if most cores would otherwise be idle.

    Each Parquet row group is read by a single task, so a few medium-sized files use only a few cores.
    """
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    if (
        2 * size_bytes / _ROW_GROUP_BYTES >= num_partitions
        or 2 * len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def materialize(
    df: DataFrame, read_schema: StructType | None = None, **options: int | str
) -> DataFrame:
    """Compute `df` once by writing it to Parquet in shared storage and reading it back.

    The result survives executor loss, supports column pruning and has a known size.
    `options` are passed to the Parquet writer.
    """
    return _round_trip_parquet(
        df, storage.temporary_folder(df.sparkSession, "step"), read_schema, **options
    )


@contextmanager
def temporary_materializer(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    with storage.scratch_folder(spark, "steps") as temp_dir:
        yield lambda df: _round_trip_parquet(df, temp_dir)


def _round_trip_parquet(
    df: DataFrame,
    temp_dir: str,
    read_schema: StructType | None = None,
    **options: int | str,
) -> DataFrame:
    path = f"{temp_dir}/{storage.generate_unique_name()}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(read_schema or df.schema).parquet(path)


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` if needed to give `is_broadcastable` and Spark's join planning reliable size statistics."""
    return df if is_broadcastable(df) else materialize(df)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising `TooManyRowsError` instead of truncating if they exceed `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"More than {max_rows:,} {description}")
    return rows
