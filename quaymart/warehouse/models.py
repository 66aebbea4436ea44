"""Registry of the sixteen warehouse models and their layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymart.sources.catalog import BRONZE, GOLD, ORDERS_RAW, SILVER, Warehouse
from quaymart.warehouse import silver, star
from quaymart.warehouse.marts import MARTS

FACT_TABLE = "fct_order_items"

# Views are listed in dependency order.
SILVER_VIEWS = {
    "stg_orders": silver.STG_ORDERS,
    "stg_customers": silver.STG_CUSTOMERS,
    "stg_products": silver.STG_PRODUCTS,
    "int_order_enriched": silver.INT_ORDER_ENRICHED,
    "int_delivery_metrics": silver.INT_DELIVERY_METRICS,
}

GOLD_TABLES = (*star.DIMENSION_KEYS, FACT_TABLE, *MARTS)

MODELS = (*SILVER_VIEWS, *GOLD_TABLES)

LAYER_BY_MODEL = (
    {ORDERS_RAW: BRONZE}
    | dict.fromkeys(SILVER_VIEWS, SILVER)
    | dict.fromkeys(GOLD_TABLES, GOLD)
)


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored model or the bronze table by name."""
    return warehouse.table(LAYER_BY_MODEL[name], name)
