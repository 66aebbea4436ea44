"""Build individual warehouse models from a data folder's `orders_raw` table.

Each function builds only what its model depends on. Gold models are written to a table of the same
name in the given warehouse (a new one by default) and read back from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quaymart.operators.concurrency import map_concurrently
from quaymart.sources.catalog import GOLD, ORDERS_RAW, Warehouse
from quaymart.sources.tables import read_table
from quaymart.warehouse import marts, silver, star
from quaymart.warehouse.models import FACT_TABLE


def compute_mart(
    spark: SparkSession, data_dir: str, name: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Return a mart as a lazy DataFrame to allow predicate pushdown and column pruning."""
    return marts.MARTS[name].from_bronze(read_table(spark, data_dir, ORDERS_RAW), only)


def _write_gold_table(
    name: str, df: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    return (warehouse or Warehouse.for_one_run(df.sparkSession)).replace_table(
        GOLD, name, df
    )


def _write_mart(
    spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None
) -> DataFrame:
    return _write_gold_table(name, compute_mart(spark, data_dir, name), warehouse)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with parsed dates, trimmed strings, order month and delivery delay."""
    return silver.stg_orders(read_table(spark, data_dir, ORDERS_RAW))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, excluding PII."""
    return silver.stg_customers(read_table(spark, data_dir, ORDERS_RAW))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product."""
    return silver.stg_products(read_table(spark, data_dir, ORDERS_RAW))


def int_order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items enriched with deduplicated customer and product attributes."""
    return silver.int_order_enriched(read_table(spark, data_dir, ORDERS_RAW))


def int_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched order items with delivery flags, margin, cost and calendar fields."""
    return silver.int_delivery_metrics(int_order_enriched(spark, data_dir))


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the date dimension from the days with an order or a shipment."""
    return _write_gold_table(
        "dim_date", star.dim_date(stg_orders(spark, data_dir)), warehouse
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customer dimension, keyed by the source customer id."""
    return _write_gold_table(
        "dim_customer", star.dim_customer(stg_customers(spark, data_dir)), warehouse
    )


def dim_product(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension, keyed by the source product id."""
    return _write_gold_table(
        "dim_product", star.dim_product(stg_products(spark, data_dir)), warehouse
    )


def dim_location(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the location dimension from order destinations, with consecutive surrogate keys."""
    return _write_gold_table(
        "dim_location", star.dim_location(stg_orders(spark, data_dir)), warehouse
    )


def dim_shipping(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the shipping dimension (shipping mode, delivery status, order status) with consecutive surrogate keys."""
    return _write_gold_table(
        "dim_shipping", star.dim_shipping(stg_orders(spark, data_dir)), warehouse
    )


def fct_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the order-item fact table with its six dimension keys."""
    orders = stg_orders(spark, data_dir)
    customers = star.dim_customer(stg_customers(spark, data_dir))
    dimensions = map_concurrently(
        spark,
        lambda build_dimension: build_dimension(orders),
        [star.dim_location, star.dim_shipping],
    )
    return _write_gold_table(
        FACT_TABLE, star.fct_order_items(orders, customers, *dimensions), warehouse
    )


def mart_supply_chain_kpi(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of business-wide KPIs."""
    return _write_mart(spark, data_dir, marts.KPI_MART, warehouse)


def mart_delivery_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of delivery performance by month, destination, shipping mode and delivery status."""
    return _write_mart(spark, data_dir, marts.DELIVERY_MART, warehouse)


def mart_sales_profitability(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of sales, profit and discount by month, market, customer segment and product."""
    return _write_mart(spark, data_dir, marts.SALES_MART, warehouse)


def mart_ml_delivery_risk_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of model features and the late-delivery label per item."""
    return _write_mart(spark, data_dir, marts.FEATURE_MART, warehouse)


def mart_executive_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of KPIs by month and market, with a risk level and health flag."""
    return _write_mart(spark, data_dir, marts.EXECUTIVE_MART, warehouse)
