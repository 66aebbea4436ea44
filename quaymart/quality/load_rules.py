"""The 26 validation rules that order data must pass before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit, when

from quaymart.operators.reshape import union_all
from quaymart.sources import storage
from quaymart.sources.schemas import ORDER_COLUMNS
from quaymart.sources.tables import create_local_dataframe

# Columns that must exist and contain no nulls.
CRITICAL_COLUMNS = (
    "order_id",
    "order_item_id",
    "market",
    "shipping_mode",
    "delivery_status",
    "customer_segment",
    "sales_per_customer",
    "late_delivery_risk",
)

# Accepted values for categorical columns, as defined by the business.
ACCEPTED_VALUES = {
    "market": ("Africa", "Europe", "LATAM", "Pacific Asia", "USCA"),
    "shipping_mode": ("First Class", "Second Class", "Same Day", "Standard Class"),
    "delivery_status": (
        "Advance shipping",
        "Late delivery",
        "Shipping canceled",
        "Shipping on time",
    ),
    "customer_segment": ("Consumer", "Corporate", "Home Office"),
    "late_delivery_risk": (0, 1),
}

# Plausible ranges, as SQL predicates on the column.
ACCEPTED_RANGES = {
    "days_for_shipping_real": "BETWEEN 0 AND 10",
    "days_for_shipment_scheduled": "BETWEEN 0 AND 5",
    "sales_per_customer": "> 0",
}


class RowCountBounds(NamedTuple):
    """Inclusive minimum and maximum row counts for a load."""

    least: int
    most: int


FULL_TABLE_ROW_BOUNDS = RowCountBounds(170_000, 200_000)
EXTRACT_ROW_BOUNDS = RowCountBounds(1, 200_000)


class RowRule(NamedTuple):
    """A row-level validation rule. A condition that evaluates to null is not a violation."""

    rule: str
    column: str
    broken_if: str


ROW_RULES = (
    *(RowRule("not_null", name, f"{name} IS NULL") for name in CRITICAL_COLUMNS),
    *(
        RowRule("in_set", name, f"{name} NOT IN {values}")
        for name, values in ACCEPTED_VALUES.items()
    ),
    *(
        RowRule("in_range", name, f"NOT {name} {bounds}")
        for name, bounds in ACCEPTED_RANGES.items()
    ),
)

_CHECKED_COLUMNS = sorted({rule.column for rule in ROW_RULES})


def failed_columns() -> Column:
    """Return the sorted, comma-separated names of the columns that fail a rule in each row, or '' if none do."""
    conditions = {
        column: " OR ".join(
            rule.broken_if for rule in ROW_RULES if rule.column == column
        )
        for column in _CHECKED_COLUMNS
    }
    return concat_ws(
        ",", *(when(expr(condition), name) for name, condition in conditions.items())
    )


def check_loads(
    df: DataFrame, loads_df: DataFrame, load_keys: Sequence[str], bounds: RowCountBounds
) -> DataFrame:
    """Validate multiple loads at once, returning one row per load with every rule's outcome in `results`.

    `loads_df` has one row per load, including empty loads, with a `present` array listing its source
    columns. Rules on missing columns fail. All row-level rules share one scan; the uniqueness check
    needs a second scan of just the ID column.
    """
    failure_counts_df = df.groupBy(*load_keys).agg(
        count("*").alias("row_count"),
        *(
            expr(f"count_if({r.broken_if})").alias(f"{r.rule}_{r.column}")
            for r in ROW_RULES
        ),
    )
    duplicate_counts_df = (
        df.dropna(subset="order_item_id")
        .groupBy(*load_keys, "order_item_id")
        .agg(count("*").alias("repeats"))
        .filter("repeats > 1")
        .drop("order_item_id")
    )
    count_columns = ["repeats", *failure_counts_df.columns[len(load_keys) :]]
    counts_df = (
        union_all(
            [
                failure_counts_df,
                duplicate_counts_df,
                loads_df.select(*load_keys, "present"),
            ]
        )
        .groupBy(*load_keys)
        .agg(
            F.max("present").alias("present"),
            *(expr(f"coalesce(sum({name}), 0)").alias(name) for name in count_columns),
        )
    )

    def build_result_sql(
        rule: str, column: str, observed: str, success: str | None = None
    ) -> str:
        success = success or f"{observed} = 0 AND array_contains(present, '{column}')"
        return f"""struct('{rule}' AS rule, '{column}' AS column_name,
                          {observed} AS observed, {success} AS success)"""

    result_exprs = [
        *(build_result_sql("exists", column, "0L") for column in CRITICAL_COLUMNS),
        *(
            build_result_sql(r.rule, r.column, f"{r.rule}_{r.column}")
            for r in ROW_RULES
        ),
        build_result_sql("unique", "order_item_id", "repeats"),
        build_result_sql(
            "row_count",
            "table_level",
            "row_count",
            f"row_count BETWEEN {bounds.least} AND {bounds.most}",
        ),
    ]
    return counts_df.selectExpr(
        *load_keys, f"array({', '.join(result_exprs)}) AS results"
    )


def write_reports(
    results_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a JSON report for each (`status`, `results`) row and return the run's output path."""
    path = f"{folder}/validation/{storage.generate_unique_name()}"
    results_df.selectExpr(
        "current_timestamp() AS checked_at",
        "* EXCEPT (results)",
        "size(results) AS total_rules",
        "size(filter(results, result -> result.success)) AS passed_rules",
        "results",
    ).write.partitionBy(*partition_by).json(path)
    return path


@dataclass(frozen=True)
class ValidationResult:
    passed: bool
    results: DataFrame
    report_path: str


def validate(
    df: DataFrame, report_folder: str, bounds: RowCountBounds = FULL_TABLE_ROW_BOUNDS
) -> ValidationResult:
    """Validate a single orders table as stored, write the report and return the result."""
    spark = df.sparkSession
    missing_columns = {
        c: lit(None).cast(ORDER_COLUMNS[c])
        for c in _CHECKED_COLUMNS
        if c not in df.columns
    }
    load_df = create_local_dataframe(spark, [(df.columns,)], "present array<string>")
    checked_df = check_loads(df.withColumns(missing_columns), load_df, [], bounds)
    results = [result.asDict() for result in checked_df.first()["results"]]
    passed = all(result["success"] for result in results)
    results_df = create_local_dataframe(spark, [(results,)], checked_df.schema)
    status = lit("PASS" if passed else "FAIL")
    path = write_reports(results_df.withColumn("status", status), report_folder)
    return ValidationResult(passed, results_df.selectExpr("inline(results)"), path)
