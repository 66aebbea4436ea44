"""Ingestion queries that load the tables of a data directory into a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymart.functions.headers import NO_ALIASES
from quaymart.ingest import load, merge
from quaymart.plans.queries import create_bronze_warehouse
from quaymart.sources.catalog import Warehouse
from quaymart.sources.tables import read_table, table_path


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the extracts, returning one row per file with its validation and load results."""
    return load.ingest(
        table_path(data_dir, "extract_lines"),
        Warehouse.for_one_run(spark),
        aliases=NO_ALIASES,
    ).extracts


def restore_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the bronze table from every parseable extract line and return its main columns."""
    bronze = load.restore(
        table_path(data_dir, "extract_lines"),
        Warehouse.for_one_run(spark),
        aliases=NO_ALIASES,
    )
    return bronze.selectExpr(
        "extract_id",
        "order_item_id",
        "order_id",
        "order_date_dateorders AS order_date_text",
        "market",
        "shipping_mode",
        "order_city",
        "product_name",
        "order_item_quantity",
        "sales_per_customer",
    )


def upsert_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order updates into bronze and return each item's final version with its merge action."""
    updates = read_table(spark, data_dir, "order_updates")
    return merge.upsert(create_bronze_warehouse(spark, data_dir), updates).selectExpr(
        "order_item_id",
        "update_id",
        "action",
        "order_id",
        "order_date_dateorders AS order_date_text",
        "market",
        "delivery_status",
        "order_status",
        "late_delivery_risk",
        "sales_per_customer",
    )
