"""Number formatting for the dashboard. Null input yields null.

Values are first rounded to nine decimal places, so that floating-point summation order cannot affect
the sign or last digit, and then rounded half to even for display.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    expr,
    format_number,
    format_string,
    lit,
    replace,
    when,
)


def _to_decimal(value: Column) -> Column:
    return value.try_cast("decimal(30, 9)")


def _format_number(
    value: Column, decimals: int, scale: str = "1", plus: str = "", thousands: str = ""
) -> Column:
    decimal_value = _to_decimal(value)
    digits = format_number(
        bround(F.abs(decimal_value) * expr(f"{scale}BD"), decimals), decimals
    )
    return concat(
        when(decimal_value < 0, "-").otherwise(plus),
        replace(digits, lit(","), lit(thousands)),
    )


def formatted(template: str, *columns: Column) -> Column:
    """Fill the template's `%s` placeholders with `columns`, returning null if any of them is null."""
    return when(concat(*columns).isNotNull(), format_string(template, *columns))


def format_integer(value: Column) -> Column:
    """Format as an integer with thousands separators, e.g. '12,345'."""
    return _format_number(value, 0, thousands=",")


def format_dollars(value: Column) -> Column:
    """Format as whole dollars, e.g. '$1,234,567' or '$-4,200'."""
    return concat(lit("$"), format_integer(value))


def format_compact_dollars(value: Column) -> Column:
    """Format as dollars, abbreviating large positive amounts, e.g. '$1.23M', '$12.3K' or '$-4,200'."""
    return (
        when(
            _to_decimal(value) >= 10**6,
            formatted("$%sM", _format_number(value, 2, scale="0.000001")),
        )
        .when(
            _to_decimal(value) >= 10**3,
            formatted("$%sK", _format_number(value, 1, scale="0.001")),
        )
        .otherwise(format_dollars(value))
    )


def format_percent(value: Column) -> Column:
    """Format a ratio as a percentage, e.g. '51.2%'."""
    return concat(_format_number(value, 1, scale="100"), lit("%"))


def format_days(value: Column, unit: str = "") -> Column:
    """Format days to two decimal places with an optional unit, e.g. '3.20' or '-0.40d'."""
    return concat(_format_number(value, 2), lit(unit))


def variance(value: Column, unit: str = "d") -> Column:
    """Format a schedule variance, always with a sign, e.g. '+0.57d', '+0.00d' or '-0.40d'."""
    return concat(_format_number(value, 2, plus="+"), lit(unit))


def format_signed_days(value: Column) -> Column:
    """Format days to one decimal place, signed unless zero, e.g. '+0.6d', '0.0d' or '-1.2d'."""
    return concat(
        when(_to_decimal(value) > 0, "+").otherwise(""),
        _format_number(value, 1),
        lit("d"),
    )
