"""Inspect warehouse tables and views and check that they are readable."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from quaymart.operators.concurrency import map_concurrently
from quaymart.operators.reshape import union_all
from quaymart.sources.catalog import (
    BRONZE,
    GOLD,
    ORDERS_RAW,
    MissingObjectError,
    Warehouse,
)
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.models import FACT_TABLE, LAYER_BY_MODEL

log = logging.getLogger(__name__)

# Bronze columns required by the downstream models.
REQUIRED_BRONZE_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_customer_id",
    "product_card_id",
    "customer_id",
    "customer_segment",
    "product_name",
    "market",
    "shipping_mode",
    "delivery_status",
    "late_delivery_risk",
    "sales_per_customer",
    "order_item_total",
    "order_date_dateorders",
    "shipping_date_dateorders",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)

PII_COLUMNS = ("customer_fname", "customer_lname", "customer_email", "customer_street")

ALL_OBJECTS = tuple(f"{layer}.{name}" for name, layer in LAYER_BY_MODEL.items())


def _log_objects(warehouse: Warehouse) -> None:
    for layer, name, object_type in warehouse.objects():
        log.info(
            "Schema %s%s holds the %s %s", warehouse.prefix, layer, object_type, name
        )


def _log_rows(title: str, df: DataFrame, limit: int) -> None:
    log.info("%s\n%s", title, df.limit(limit).toPandas().to_string(index=False))


def describe_bronze(warehouse: Warehouse) -> DataFrame:
    """List the bronze columns, including any missing required ones, and log a preview without PII."""
    bronze_df = warehouse.table(BRONZE, ORDERS_RAW)
    _log_objects(warehouse)
    _log_rows("First bronze rows", bronze_df.drop(*PII_COLUMNS), 5)
    _log_rows(
        "Dates as delivered",
        bronze_df.select(bronze_df.colRegex("`.*_dateorders`")),
        20,
    )

    row_count = bronze_df.count()
    column_rows = [
        (
            name,
            position,
            data_type,
            "PASS" if name in REQUIRED_BRONZE_COLUMNS else "INFO",
            row_count,
        )
        for position, (name, data_type) in enumerate(bronze_df.dtypes, start=1)
    ]
    missing_columns = [
        name for name in REQUIRED_BRONZE_COLUMNS if name not in bronze_df.columns
    ]
    return create_local_dataframe(
        warehouse.spark,
        column_rows
        + [(name, None, None, "MISSING", row_count) for name in missing_columns],
        "column_name string, position int, data_type string, status string, table_rows bigint",
    )


def list_columns(warehouse: Warehouse) -> DataFrame:
    """List the columns of every table and view with their data types and null counts.

    All counts run in a single query so Spark can reuse shuffles and broadcasts shared between views.
    """
    objects = warehouse.objects()
    dfs = map_concurrently(
        warehouse.spark, lambda obj: warehouse.table(*obj[:2]), objects
    )
    count_dfs = [
        _count_rows_and_non_nulls(object_index, df)
        for object_index, df in enumerate(dfs)
    ]
    return create_local_dataframe(
        warehouse.spark,
        [
            (
                *objects[object_index],
                column_index + 1,
                *column,
                total,
                total - non_null_counts[column_index],
            )
            for object_index, (total, *non_null_counts) in sorted(
                union_all(count_dfs).collect() if count_dfs else []
            )
            for column_index, column in enumerate(dfs[object_index].dtypes)
        ],
        """layer string, object_name string, stored_as string, position int, column_name string,
           data_type string, row_count bigint, null_count bigint""",
    )


def _count_rows_and_non_nulls(object_index: int, df: DataFrame) -> DataFrame:
    """Return one row with `object_index` and an array of the row count followed by each column's non-null count."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    counts_sql = ", ".join(f"count({name})" for name in ("*", *renamed_df.columns))
    return renamed_df.selectExpr(
        f"{object_index} AS number", f"array({counts_sql}) AS counts"
    )


def check_objects(
    warehouse: Warehouse, object_names: Sequence[str] = ALL_OBJECTS
) -> DataFrame:
    """Count the rows of each `layer.name` and the fact table's null date keys, recording any read errors."""

    def check_object(object_name: str) -> tuple:
        layer, name = object_name.split(".")
        null_date_key_exprs = ["NULL", "NULL"]
        if (layer, name) == (GOLD, FACT_TABLE):
            null_date_key_exprs = [
                "count_if(order_date_key IS NULL)",
                "count_if(shipping_date_key IS NULL)",
            ]
        try:
            counts = (
                warehouse.table(layer, name)
                .selectExpr("count(*)", *null_date_key_exprs)
                .first()
            )
        except (MissingObjectError, PySparkException, Py4JJavaError) as error:
            log.warning("%s can't be read: %s", object_name, error)
            return object_name, "ERROR", None, None, None, str(error)
        return object_name, "OK", *counts, None

    _log_objects(warehouse)
    return create_local_dataframe(
        warehouse.spark,
        map_concurrently(warehouse.spark, check_object, object_names),
        """object_name string, status string, row_count bigint,
           null_order_date_keys bigint, null_shipping_date_keys bigint, error string""",
    )
