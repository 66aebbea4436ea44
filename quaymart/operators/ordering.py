"""Running totals and row numbers that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from quaymart.operators.sizing import is_broadcastable, materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add per-group `running_<c>` (including the current row) and `total_<c>` sums for each column.

    `order_by` must be unique within a group, and `columns` must not contain nulls. Unless `df` is
    small, it is range-partitioned by the sort order. Each partition is summed independently, then
    offset by the same group's sums from the other partitions.
    """
    if is_broadcastable(df):
        return _with_window_totals(df, group_by, order_by, columns)

    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned).withColumn(
        "_part", struct("_range", *group_by)
    )

    subtotals = partitioned.groupBy("_range", *group_by).agg(
        *(F.sum(c).alias(c) for c in columns)
    )
    subtotals = _with_window_totals(
        subtotals.withColumn("_parts", lit(1)),
        group_by,
        ["_range"],
        [*columns, "_parts"],
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets = subtotals.filter("total__parts > 1").select(
        struct("_range", *group_by).alias("_part"),
        *(expr(f"running_{c} - {c}").alias(f"_before_{c}") for c in columns),
        *(expr(f"total_{c} - {c}").alias(f"_outside_{c}") for c in columns),
    )
    local_totals = _with_window_totals(
        partitioned, ["_range", *group_by], order_by, columns
    )
    return local_totals.join(broadcast(offsets), "_part", "left").select(
        *df.columns,
        *(
            expr(f"running_{c} + coalesce(_before_{c}, 0)").alias(f"running_{c}")
            for c in columns
        ),
        *(
            expr(f"total_{c} + coalesce(_outside_{c}, 0)").alias(f"total_{c}")
            for c in columns
        ),
    )


def _with_window_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(F.sum(c).over(running_window).alias(f"running_{c}") for c in columns),
        *(F.sum(c).over(total_window).alias(f"total_{c}") for c in columns),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend `output_column` with consecutive row numbers starting at 1."""
    totals = with_running_totals(
        df.withColumn("_rows", lit(1)), [], order_by, ["_rows"]
    )
    return totals.select(col("running__rows").alias(output_column), *df.columns)


def position(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number for report rows already aggregated by label or limited to a top N.

    For data that grows with order volume, use `with_row_number`, `top_n` or `top_n_per_group`.
    """
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows, with their `position` as the first column."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(position(*order_by).alias("position"), "*")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return each group's top `n` rows with their `position`. Spark applies the limit before the shuffle."""
    ranked = df.withColumn("position", position(*order_by, within=group_by))
    return ranked.filter(col("position") <= n)
