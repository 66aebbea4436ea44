"""Data quality checks on the `orders_raw` table in a data directory.

Checks on warehouse objects first build their inputs in a new warehouse.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymart.plans import build
from quaymart.plans.queries import create_warehouse_with_models, create_bronze_warehouse
from quaymart.quality import inspection, load_rules, model_tests, profile, reconcile
from quaymart.sources.catalog import ORDERS_RAW
from quaymart.sources.storage import run_folder
from quaymart.sources.tables import read_table
from quaymart.warehouse.marts import FEATURE_MART, KPI_MART
from quaymart.warehouse.models import FACT_TABLE, read_model
from quaymart.warehouse.queries import stg_orders


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw order items and return the result of each load rule."""
    orders_df = read_table(spark, data_dir, ORDERS_RAW)
    return load_rules.validate(orders_df, run_folder(spark, "reports")).results


def check_warehouse_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared tests on the silver and gold models and return the results."""
    warehouse = create_warehouse_with_models(spark, data_dir, marts=[FEATURE_MART])
    return model_tests.run_model_tests(spark, partial(read_model, warehouse))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile grain, keys and totals across the warehouse layers."""
    return reconcile.reconcile_layers(
        partial(read_model, create_warehouse_with_models(spark, data_dir))
    )


def reconcile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored KPIs with values recomputed from the stored fact table."""
    warehouse = create_warehouse_with_models(spark, data_dir, marts=[KPI_MART])
    return reconcile.reconcile_kpis(
        read_model(warehouse, FACT_TABLE), read_model(warehouse, KPI_MART)
    )


def verify_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze table's columns and flag any missing required ones."""
    return inspection.describe_bronze(create_bronze_warehouse(spark, data_dir))


def verify_layer_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for all objects. `gold.not_built` is a negative control that must report an error."""
    object_names = [*inspection.ALL_OBJECTS, "gold.not_built"]
    return inspection.check_objects(
        create_warehouse_with_models(spark, data_dir), object_names
    ).drop("error")


def profile_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates, missing values and value ranges in the staged orders."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    build.build_silver(warehouse, ["stg_orders"])
    return profile.profile_staging(warehouse, warehouse.reports)


def staged_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for markets, shipping modes, delivery statuses and labels."""
    return profile.compute_value_frequencies(stg_orders(spark, data_dir))


def first_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten staged rows with the lowest item IDs as a deterministic sample."""
    return profile.get_first_items(stg_orders(spark, data_dir))


def warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list every column with its data type and null count."""
    return inspection.list_columns(create_warehouse_with_models(spark, data_dir))
