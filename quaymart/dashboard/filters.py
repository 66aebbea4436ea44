"""Dashboard sidebar filters: the available options and how a selection filters mart rows.

A null choice matches all rows. The date range applies only if both bounds are set, and is compared with
the first day of a row's month. Filters on columns that a mart doesn't have are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
    when,
)

from quaymart.functions.dates import month_start
from quaymart.operators.joins import lookup
from quaymart.operators.ordering import position
from quaymart.operators.reshape import stack_columns, union_all, filter_without_pushdown
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import MONTH

FILTER_DIMENSIONS = ("market", "shipping_mode", "customer_segment")

# Maximum number of distinct choice combinations to inline as literals; above this, a join is used.
MAX_INLINE_CHOICES = 64


@dataclass(frozen=True)
class Selection:
    """The filter values selected in the sidebar."""

    date_from: date | None = None
    date_to: date | None = None
    market: str | None = None
    shipping_mode: str | None = None
    customer_segment: str | None = None

    def keep(self, mart_df: DataFrame, is_stored: bool = True) -> DataFrame:
        """Filter a mart by this selection. Null months are dropped, as the dashboard always has a date range.

        The date predicate is pushed down to the scan for stored marts. Otherwise it is applied after month parsing.
        """
        if MONTH in mart_df.columns:
            month = col(MONTH)
            date_predicate = col(MONTH).isNotNull()
            if self.date_from and self.date_to:
                start, end = (
                    day.isoformat()[:7] for day in (self.date_from, self.date_to)
                )
                date_predicate = (
                    month >= start if self.date_from.day == 1 else month > start
                ) & (month <= end)
            mart_df = (
                mart_df.filter(date_predicate)
                if is_stored
                else filter_without_pushdown(mart_df, date_predicate)
            )
        for dimension in FILTER_DIMENSIONS:
            if dimension in mart_df.columns and getattr(self, dimension) is not None:
                mart_df = mart_df.filter(col(dimension) == getattr(self, dimension))
        return mart_df


def choices(dimensions: tuple[str, ...] = FILTER_DIMENSIONS) -> Column:
    """Pack the filter dimensions into a `choices` struct for use as a null-safe join key."""
    return struct(*dimensions).alias("choices")


def join_filters(df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each row once per matching filter, tagged with its `filter_id`.

    Each row is exploded into the few combinations of its own values and null wildcards. This allows
    an equi-join, whose cost scales with the output size rather than rows times filters.
    """
    dimensions = tuple(name for name in FILTER_DIMENSIONS if name in df.columns)
    keyed_filters_df = filters_df.select(
        "filter_id", "date_from", "date_to", choices(dimensions)
    )
    matched_df = _with_matching_choices(df, dimensions).join(
        keyed_filters_df, "choices"
    )
    in_range = f"{month_start(MONTH)} BETWEEN date_from AND date_to"
    return matched_df.filter(
        f"date_from IS NULL OR date_to IS NULL OR {in_range}"
    ).select("filter_id", *df.columns)


def join_filter_choices(df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each row once per matching `choices` value, ignoring date ranges.

    Filters that differ only in dates share the same `choices`. When there are few enough
    combinations to inline, each row is exploded only into those it matches.
    """
    choices_df = filters_df.select(choices()).distinct()
    combinations = [
        row.choices.asDict()
        for row in choices_df.limit(MAX_INLINE_CHOICES + 1).collect()
    ]
    if not 0 < len(combinations) <= MAX_INLINE_CHOICES:
        exploded_df = _with_matching_choices(df, FILTER_DIMENSIONS)
        return (
            lookup(exploded_df, choices_df.withColumn("wanted", lit(True)), "choices")
            .filter("wanted")
            .drop("wanted")
        )

    def build_match_expr(combination: dict[str, str | None]) -> Column:
        predicates = (
            col(name) == value
            for name, value in combination.items()
            if value is not None
        )
        choices_struct = struct(
            *(
                lit(value).cast("string").alias(name)
                for name, value in combination.items()
            )
        )
        return when(reduce(and_, predicates, lit(True)), choices_struct)

    return df.withColumn(
        "choices", explode(array_compact(array(*map(build_match_expr, combinations))))
    )


def _with_matching_choices(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    input_columns = df.columns
    for name in dimensions:
        candidates_sql = f"if({name} IS NULL, array({name}), array({name}, NULL))"
        df = df.withColumn(f"_{name}", explode(expr(candidates_sql)))
    return df.select(
        *input_columns,
        struct(*(col(f"_{n}").alias(n) for n in dimensions)).alias("choices"),
    )


def filter_options(delivery: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each filter dimension's distinct values with their sort positions, plus the earliest and latest months."""
    bounds = ("date_from", "date_to")
    months_df = delivery.withColumns(dict.fromkeys(bounds, concat(MONTH, lit("-01"))))
    values_df = union_all(
        [
            stack_columns(
                months_df, ("market", "shipping_mode", *bounds), "filter_name", "value"
            ),
            stack_columns(sales, ("customer_segment",), "filter_name", "value"),
            create_local_dataframe(
                sales.sparkSession,
                [(name, None) for name in bounds],
                "filter_name string, value string",
            ),
        ]
    )
    latest_first = expr("if(filter_name = 'date_to', value, NULL)").desc()
    position_col = position(
        latest_first, asc_nulls_last("value"), within=["filter_name"]
    )
    options_df = values_df.distinct().select(
        "filter_name", position_col.alias("position"), "value"
    )
    return options_df.filter(
        "if(startswith(filter_name, 'date_'), position = 1, value IS NOT NULL)"
    )
