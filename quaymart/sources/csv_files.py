"""CSV exports for spreadsheets and reporting tools. Every file is UTF-8 with a byte-order mark and a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quaymart.operators.sizing import materialize
from quaymart.sources.schemas import require_columns

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values may contain line breaks, so files aren't splittable; keep each small enough for one task to read.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> str:
    """Write `df` as CSV to `<folder>/<name>`, overwriting any previous export, and return the path.

    The byte-order mark is prepended to the first column name, so every part file starts with it
    and none has to be rewritten afterwards. `partition_by` writes each value of that column to its
    own subfolder.
    """
    path = f"{folder}/{name}"
    partition_column = None if partition_by is None else f"for_{partition_by}"
    if partition_column:
        df = df.withColumn(partition_column, col(partition_by))
    first_column, *other_columns = df.columns
    writer = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write.mode(
        "overwrite"
    )
    if partition_column:
        writer = writer.partitionBy(partition_column).option(
            "partitionOverwriteMode", "static"
        )
    writer.options(emptyValue="", maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        path
    )
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export with all columns as strings, or only the typed columns in `schema`, matched by name."""
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        **_CSV_OPTIONS,
    }
    raw_df = spark.read.options(**options).csv(path)
    if schema is None:
        return raw_df
    require_columns(raw_df, schema.names)
    fields = [
        schema[field.name] if field.name in schema.names else field
        for field in raw_df.schema
    ]
    return (
        spark.read.schema(StructType(fields))
        .options(**options)
        .csv(path)
        .select(*schema.names)
    )


def save_report(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize `df`, write it as CSV and return the materialized DataFrame for reuse."""
    materialized_df = materialize(df)
    write_csv(materialized_df, folder, name, partition_by)
    return materialized_df


def save_numeric_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a large numeric report as CSV and read it back.

    Numbers round-trip through CSV exactly, so unlike `save_report` this needs no materialized copy.
    """
    return read_csv(df.sparkSession, write_csv(df, folder, name), df.schema)
