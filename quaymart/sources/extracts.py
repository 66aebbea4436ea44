"""Read and parse order extracts: Latin-1 CSV files, each with its own header.

All files are loaded into one DataFrame of lines (`extract_id`, `line_no`, `raw_line`), so that any
number of files, in any column order, are parsed in one scan and large files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, pandas_udf

from quaymart.functions.csv_fields import split_fields, cast_field
from quaymart.functions.headers import SOURCE_ALIASES, Aliases, normalize_unique_names
from quaymart.operators.joins import lookup
from quaymart.operators.reshape import filter_without_pushdown
from quaymart.operators.sizing import materialize, ensure_parallelism
from quaymart.session import ship_package
from quaymart.sources.schemas import ORDER_COLUMNS, require_columns

LINE_COLUMNS = ("extract_id", "line_no", "raw_line")

HeaderNormaliser = Callable[[Iterable[str], Aliases], list[str]]

_COLUMNS_BY_TYPE = {
    data_type: [name for name in ORDER_COLUMNS if ORDER_COLUMNS[name] == data_type]
    for data_type in ("string", "bigint", "int", "double")
}

_LAYOUT_SCHEMA = ", ".join(
    [
        "present array<string>",
        *(f"{dtype}_positions array<int>" for dtype in _COLUMNS_BY_TYPE),
    ]
)


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob pattern by extension: CSV as raw lines, Parquet with its stored schema."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix == "parquet":
        return spark.read.parquet(path)
    if suffix != "csv":
        raise ValueError(f"Only .csv and .parquet sources can be read, not {path}")
    # The text source passes bytes through unchanged. Line numbers are only used to find the header,
    # so they are only assigned in each file's first split.
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS extract_id",
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS line_no",
        "binary(value) AS raw_line",
    )


def has_line_columns(df: DataFrame) -> bool:
    return set(LINE_COLUMNS) <= set(df.columns)


def _fields(line_column: str) -> str:
    return split_fields(f"decode({line_column}, 'ISO-8859-1')")


def _resolve_layout(
    header: list[str], normaliser: HeaderNormaliser, aliases: Aliases
) -> dict:
    """Return the header positions for each data type: bronze columns first, then validation-only fields.

    Validation-only fields are recognised only by `normalize_unique_names`. They are type-checked but not loaded.
    """
    names = normaliser(header, aliases)
    repaired_names = normalize_unique_names(header, aliases)
    layout = {"present": [name for name in ORDER_COLUMNS if name in names]}
    for dtype, columns in _COLUMNS_BY_TYPE.items():
        load_positions = [
            names.index(name) if name in names else -1 for name in columns
        ]
        validation_positions = [
            i
            for i, name in enumerate(repaired_names)
            if name in columns and i not in load_positions
        ]
        layout[f"{dtype}_positions"] = load_positions + validation_positions
    return layout


@dataclass(frozen=True)
class ParsedExtracts:
    """The result of parsing extract files.

    `files` has one row per `extract_id` with its `header` fields and the bronze columns `present`.
    `lines` has one row per line with its `fields`, the bronze columns and a `readable` flag.
    Each file's header counts as one unreadable line.
    """

    files: DataFrame
    lines: DataFrame

    def rows(self) -> DataFrame:
        return filter_without_pushdown(self.lines, col("readable")).select(
            "extract_id", *ORDER_COLUMNS
        )


def parse_extracts(
    lines: DataFrame,
    normaliser: HeaderNormaliser = normalize_unique_names,
    aliases: Aliases = SOURCE_ALIASES,
) -> ParsedExtracts:
    """Parse lines into the bronze schema, matching columns on the header names from `normaliser`.

    A line is unreadable if it is blank or a header, has a different field count from its header, or
    has text in a numeric column. Columns missing from a file are null. `aliases` maps alternative
    header names to bronze columns.
    """
    require_columns(lines, LINE_COLUMNS)
    ship_package(lines.sparkSession)

    @pandas_udf(_LAYOUT_SCHEMA)
    def resolve_layouts(headers: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_resolve_layout(list(header), normaliser, aliases) for header in headers]
        )

    files = materialize(
        lines.dropna(subset="line_no")
        .groupBy("extract_id")
        .agg(min_by("raw_line", "line_no").alias("header_line"))
        .withColumn("header", expr(_fields("header_line")))
        .withColumn("layout", resolve_layouts("header"))
        .selectExpr(
            "extract_id", "header_line", "header", "size(header) AS width", "layout.*"
        )
    )

    lines_with_layout = lookup(
        ensure_parallelism(lines).drop("line_no"),
        files.drop("header", "present"),
        "extract_id",
        "raw_line",
    )
    return ParsedExtracts(
        files.select("extract_id", "header", "present"), _cast_fields(lines_with_layout)
    )


def _cast_fields(lines: DataFrame) -> DataFrame:
    """Cast fields as one array per data type; generated code for 52 separate columns is too large to JIT-compile."""
    text_df = lines.withColumn("fields", expr(_fields("raw_line"))).selectExpr(
        "*",
        *(
            f"transform({dtype}_positions, at -> nullif(get(fields, at), '')) AS {dtype}_texts"
            for dtype in _COLUMNS_BY_TYPE
        ),
    )
    typed_df = text_df.selectExpr(
        "*",
        *(
            f"transform({dtype}_texts, text -> {cast_field('text', dtype)}) AS {dtype}_values"
            for dtype in _COLUMNS_BY_TYPE
        ),
    )
    readable_conditions = [
        "length(raw_line) > 0 AND raw_line != header_line AND size(fields) = width",
        *(
            f"size(array_compact({dtype}_values)) = size(array_compact({dtype}_texts))"
            for dtype in _COLUMNS_BY_TYPE
        ),
    ]
    columns = (
        f"{dtype}_values[{_COLUMNS_BY_TYPE[dtype].index(name)}] AS {name}"
        for name, dtype in ORDER_COLUMNS.items()
    )
    return typed_df.selectExpr(
        "extract_id",
        "fields",
        *columns,
        f"{' AND '.join(readable_conditions)} AS readable",
    )
