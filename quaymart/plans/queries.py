"""End-to-end jobs on the tables in a data directory, each run in a new warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quaymart.functions.headers import NO_ALIASES
from quaymart.plans import build, daily, exports, incremental
from quaymart.plans.publish import publish
from quaymart.sources.catalog import BRONZE, ORDERS_RAW, Warehouse
from quaymart.sources.storage import run_folder
from quaymart.sources.tables import read_table, table_path
from quaymart.warehouse.marts import FEATURE_MART, MARTS
from quaymart.warehouse.queries import compute_mart


def create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose bronze table points to `orders_raw` in `data_dir`, without copying the data."""
    warehouse = Warehouse.for_one_run(spark)
    warehouse.link_table(BRONZE, ORDERS_RAW, table_path(data_dir, ORDERS_RAW))
    return warehouse


def create_warehouse_with_models(
    spark: SparkSession, data_dir: str, marts: Collection[str] = tuple(MARTS)
) -> Warehouse:
    """Create a warehouse with the silver views, the star schema and the given marts."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    build.build_models(warehouse, marts)
    return warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models, and return one row per stored model with its size."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    build.build_and_test(warehouse)
    return build.describe_models(warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the extracts and return the published executive summary."""
    source_path = table_path(data_dir, "extract_lines")
    warehouse = Warehouse.for_one_run(spark)
    return daily.run_daily(
        source_path, warehouse, Warehouse.for_one_run(spark), aliases=NO_ALIASES
    ).summary


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform a dry run, then publish, and return one row per run and model."""
    source = create_warehouse_with_models(spark, data_dir)
    target = Warehouse.for_one_run(spark)
    return publish(source, target).union(publish(source, target, execute=True))


def export_bi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold tables for a BI tool and return the size of each export."""
    marts = [name for name in MARTS if name != FEATURE_MART]
    return exports.export_bi_tables(
        create_warehouse_with_models(spark, data_dir, marts), run_folder(spark, "bi")
    )


def export_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature mart and return the rows read back from the exported files."""
    features = compute_mart(spark, data_dir, FEATURE_MART)
    return exports.export_ml_dataset(features, run_folder(spark, "dataset"))


def export_review_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a sample of each warehouse object and return the source and sample sizes."""
    return exports.export_samples(
        create_warehouse_with_models(spark, data_dir), run_folder(spark, "samples")
    )


def refresh_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary, upsert the order updates and rewrite the affected months."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    incremental.rebuild_summary(warehouse)
    return incremental.merge_and_refresh(
        warehouse, read_table(spark, data_dir, "order_updates")
    )
