"""Aggregates, ratios and threshold bands with consistent null and zero handling across reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, rint, try_divide, when


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def sums(*columns: str) -> list[Column]:
    """Return `sum_or_zero` of each column, aliased to the column name."""
    return [sum_or_zero(name).alias(name) for name in columns]


def means(*columns: str) -> list[Column]:
    """Return the mean of each column, aliased to the column name."""
    return [avg(name).alias(name) for name in columns]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def share_of_total(column: str, scale: int = 1) -> Column:
    """Return each row's share of the column total in an aggregated report, or null if the total is 0."""
    return try_divide(col(column) * scale, F.sum(column).over(Window.partitionBy()))


def round_for_comparison(column: Column | str, decimals: int = 9) -> Column:
    """Round a measure so that floating-point summation order cannot affect its rank or band.

    Uses plain arithmetic because `round` allocates a decimal object for every value.
    """
    value = col(column) if isinstance(column, str) else column
    return rint(value * 10.0**decimals) / 10.0**decimals


@dataclass(frozen=True)
class Bands:
    """Maps a measure to the label of the highest threshold it exceeds (or equals, if `inclusive`)."""

    limits: dict[float, str]
    lowest: str
    inclusive: bool = False

    def label(self, value: Column) -> Column:
        label = lit(self.lowest)
        for threshold, band_name in sorted(self.limits.items()):
            label = when(
                value >= threshold if self.inclusive else value > threshold, band_name
            ).otherwise(label)
        return label
