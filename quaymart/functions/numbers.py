"""SQL expression builders for numeric casts from other types, such as string or floating point."""

from quaymart.functions.csv_fields import cast_field

# Wide enough for any 64-bit ID, which could lose precision as a double.
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"


def is_blank(column: str) -> str:
    return f"coalesce(trim({column}), '') = ''"


def try_cast_exact(column: str, data_type: str) -> str:
    """Cast to `data_type`, or null if the type cannot represent the value, e.g. 3.7 as an int."""
    if data_type in ("string", "double"):
        return cast_field(f"string({column})", data_type)
    decimal_expr = f"try_cast({column} AS {_EXACT_DECIMAL_TYPE})"
    return f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {data_type}), NULL)"


def cast_nearest(column: str, data_type: str) -> str:
    """Cast to the nearest `data_type` value. Blank strings become null; other invalid values fail the query."""
    is_integral = data_type in ("int", "bigint")
    cast_expr = try_cast_exact(
        (
            f"round(try_cast({column} AS {_EXACT_DECIMAL_TYPE}))"
            if is_integral
            else column
        ),
        data_type,
    )
    error_expr = (
        f"raise_error('{column} holds a value that is no {data_type}: ' || {column})"
    )
    return f"coalesce({cast_expr}, if({is_blank(column)}, NULL, {error_expr}))"
