"""Readers for input tables, each stored in a data folder as a `<name>.parquet` file or folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaymart.sources.schemas import TABLE_SCHEMAS
from quaymart.sources.storage import escape_glob

# Split a backlog into micro-batches to limit a hot key's rows per task and the work replayed on restart.
BYTES_PER_BATCH = 4 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of `table`."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**rate_limit)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The file source requires a glob pattern to read a single file."""
    return stream_files(spark, f"{escape_glob(str(data_dir))}/{{{name}.parquet}}", name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
