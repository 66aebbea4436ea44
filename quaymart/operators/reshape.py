"""Helpers to unpivot columns, union DataFrames and filter without predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and column, keeping nulls, so a single scan covers all `columns`."""
    stack_args = ", ".join(
        f"'{c}', {f'CAST({c} AS {as_type})' if as_type else c}" for c in columns
    )
    return df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS ({name_column}, {value_column})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed text, without predicate pushdown.

    Spark would push a regular filter below the projection and recompute those columns for every
    reference, even though no scan can apply it. An `explode` that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
