"""Data profiles of the staged orders, each computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit

from quaymart.operators.concurrency import run_concurrently
from quaymart.operators.ordering import with_running_totals
from quaymart.operators.reshape import stack_columns
from quaymart.sources.catalog import BRONZE, ORDERS_RAW, SILVER, Warehouse
from quaymart.sources.csv_files import save_report, write_csv

_NOT_NULL_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_customer_id",
    "product_card_id",
    "order_date",
    "shipping_date",
    "market",
    "shipping_mode",
    "delivery_status",
    "late_delivery_risk",
)

# Maps each metric name in the profile to its numeric source column.
_RANGE_COLUMNS = {
    "days_real": "days_for_shipping_real",
    "days_scheduled": "days_for_shipment_scheduled",
    "delivery_delay": "delivery_delay_days",
    "sales": "sales",
    "order_item_total": "order_item_total",
    "quantity": "order_item_quantity",
}

_LABEL_COLUMN = "late_delivery_risk"
_FREQUENCY_COLUMNS = ("market", "shipping_mode", "delivery_status", _LABEL_COLUMN)


def _metric_sql(
    name: str,
    group: str,
    number: str = "NULL",
    time: str = "NULL",
    must_be: int | None = None,
) -> str:
    status = (
        "'INFO'" if must_be is None else f"if({number} = {must_be}, 'PASS', 'CHECK')"
    )
    return f"""struct('{name}' AS metric, '{group}' AS check_group, double({number}) AS number_value,
                      CAST({time} AS timestamp_ltz) AS time_value, {status} AS status)"""


def profile_orders(orders_df: DataFrame, expected_rows: int) -> DataFrame:
    """Profile duplicates, missing values, date ranges and numeric ranges, with a status for each metric."""
    dtypes = dict(orders_df.dtypes)
    duplicate_count_sql = "count(*) - count(DISTINCT order_item_id)"
    metrics = [
        _metric_sql(
            "total_rows", "row_count_unique", "count(*)", must_be=expected_rows
        ),
        _metric_sql(
            "duplicated_order_item_id",
            "row_count_unique",
            duplicate_count_sql,
            must_be=0,
        ),
        _metric_sql(
            "distinct_order_year_month",
            "date_range",
            "count(DISTINCT order_year_month)",
        ),
    ]
    for name in _NOT_NULL_COLUMNS:
        value_expr = f"nullif({name}, '')" if dtypes[name] == "string" else name
        metrics.append(
            _metric_sql(
                f"null_{name}",
                "null_check",
                f"count_if({value_expr} IS NULL)",
                must_be=0,
            )
        )
    for agg_func in ("min", "max"):
        for name in ("order_date", "shipping_date"):
            metrics.append(
                _metric_sql(
                    f"{agg_func}_{name}", "date_range", time=f"{agg_func}({name})"
                )
            )
        for name, column in _RANGE_COLUMNS.items():
            metrics.append(
                _metric_sql(
                    f"{agg_func}_{name}", "range_check", f"{agg_func}({column})"
                )
            )
    return orders_df.selectExpr(f"array({', '.join(metrics)}) AS metrics").selectExpr(
        "inline(metrics)"
    )


def get_first_items(orders_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows with the lowest item IDs. Finding the cutoff ID first enables predicate pushdown."""
    ids = (
        orders_df.select("order_item_id").dropna().orderBy("order_item_id").take(limit)
    )
    if len(ids) == limit:
        orders_df = orders_df.filter(col("order_item_id") <= ids[-1][0])
    return orders_df.orderBy(asc_nulls_last("order_item_id")).limit(limit)


def profile_staging(
    warehouse: Warehouse, folder: str, expected_rows: int | None = None
) -> DataFrame:
    """Profile the staging view and write the profile and the ten rows with the lowest item IDs as CSV.

    Fails if the view doesn't exist. `expected_rows` defaults to the bronze row count.
    """
    orders_df = warehouse.table(SILVER, "stg_orders")
    if expected_rows is None:
        expected_rows = warehouse.table(BRONZE, ORDERS_RAW).count()
    profile_df, _ = run_concurrently(
        warehouse.spark,
        lambda: save_report(
            profile_orders(orders_df, expected_rows), folder, "stg_orders_profile"
        ),
        lambda: write_csv(get_first_items(orders_df), folder, "stg_orders_first_items"),
    )
    return profile_df


def compute_value_frequencies(orders_df: DataFrame) -> DataFrame:
    """Count categorical values, ranking markets, modes and statuses by descending frequency and labels by value."""
    unpivoted_df = stack_columns(
        orders_df, _FREQUENCY_COLUMNS, "column_name", "value", as_type="string"
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    sort_key = expr(
        f"if(column_name = '{_LABEL_COLUMN}', try_cast(value AS bigint), -row_count)"
    )
    order_by = [sort_key.asc_nulls_last(), asc_nulls_last("value")]
    ranked_df = with_running_totals(
        counts_df.withColumn("places", lit(1)), ["column_name"], order_by, ["places"]
    )
    return ranked_df.selectExpr(*counts_df.columns, "int(running_places) AS position")
