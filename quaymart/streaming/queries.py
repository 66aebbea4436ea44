"""Run the streaming jobs to completion on a data folder's tables, each in a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymart.sources.catalog import BRONZE, GOLD, ORDERS_RAW, Warehouse
from quaymart.sources.tables import read_table, stream_table
from quaymart.streaming import jobs


def delivery_destinations(warehouse: Warehouse) -> DataFrame:
    """Return each loaded update's destination (accepted or quarantine) and the columns that failed validation."""
    keys = ["update_id", "order_item_id"]
    accepted_df = warehouse.table(BRONZE, jobs.ACCEPTED_TABLE).selectExpr(
        *keys, "'accepted'", "''"
    )
    quarantined_df = warehouse.table(BRONZE, jobs.QUARANTINE_TABLE)
    return quarantined_df.selectExpr(
        *keys, "'quarantine' AS destination", "failed_columns"
    ).union(accepted_df)


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order updates through row-level validation and return one row per update."""
    warehouse = Warehouse.for_one_run(spark)
    jobs.load_validated(
        stream_table(spark, data_dir, "order_updates"), warehouse
    ).awaitTermination()
    return delivery_destinations(warehouse)


def market_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order items and return the final KPIs by month and market."""
    warehouse = Warehouse.for_one_run(spark)
    jobs.track_market_month_kpis(
        stream_table(spark, data_dir, ORDERS_RAW), warehouse
    ).awaitTermination()
    return warehouse.table(GOLD, jobs.MARKET_MONTH_KPIS_TABLE)


def late_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of new orders with the saved models and return the alerts."""
    warehouse = Warehouse.for_one_run(spark)
    models = read_table(spark, data_dir, "saved_models")
    jobs.raise_alerts(
        stream_table(spark, data_dir, "new_orders"), models, warehouse
    ).awaitTermination()
    return warehouse.table(GOLD, jobs.ALERTS_TABLE).drop("batch_id")
