"""CSV exports of the warehouse: BI tables, the ML training dataset and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymart.operators.concurrency import map_concurrently
from quaymart.sources.catalog import Warehouse
from quaymart.sources.csv_files import read_csv, write_csv
from quaymart.sources.schemas import require_columns
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import FEATURE_MART, FEATURE_MART_COLUMNS, MARTS
from quaymart.warehouse.models import LAYER_BY_MODEL, read_model

# Export names that the BI tool expects for the gold tables.
BI_EXPORTS = (
    "01_mart_supply_chain_kpi",
    "02_mart_delivery_performance",
    "03_mart_sales_profitability",
    "04_mart_executive_summary",
    "05_fct_order_items",
    "06_dim_date",
    "07_dim_customer",
    "08_dim_product",
    "09_dim_location",
    "10_dim_shipping",
)

# int_delivery_metrics has all columns of int_order_enriched, so one sample covers both.
SAMPLED_OBJECTS = tuple(name for name in LAYER_BY_MODEL if name != "int_order_enriched")
SAMPLE_ROWS = 100


def export_bi_tables(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export ten gold tables in full, reading each back to count its rows, columns and empty cells."""

    def export_table(export_name: str) -> tuple:
        source_df = read_model(warehouse, export_name.split("_", 1)[1])
        exported_df = read_csv(
            warehouse.spark, write_csv(source_df, output_dir, export_name)
        )
        non_null_expr = " + ".join(f"count({name})" for name in exported_df.columns)
        row_count, non_null_count = exported_df.selectExpr(
            "count(*)", non_null_expr
        ).first()
        column_count = len(exported_df.columns)
        return (
            export_name,
            row_count,
            column_count,
            row_count * column_count - non_null_count,
        )

    return create_local_dataframe(
        warehouse.spark,
        map_concurrently(warehouse.spark, export_table, BI_EXPORTS),
        "export_name string, row_count bigint, column_count int, empty_cells bigint",
    )


def export_ml_dataset(features: DataFrame, output_dir: str) -> DataFrame:
    """Export the feature mart and read it back as training would. Empty strings become null."""
    require_columns(features, FEATURE_MART_COLUMNS)
    return read_csv(
        features.sparkSession,
        write_csv(features, output_dir, FEATURE_MART),
        features.schema,
    )


def read_ml_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported feature mart using the mart's schema. Raises an error listing any missing columns."""
    return read_csv(spark, path, MARTS[FEATURE_MART].empty(spark).schema)


def export_samples(
    warehouse: Warehouse, output_dir: str, max_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Export up to `max_rows` rows of each warehouse object for manual review."""

    def export_sample(name: str) -> tuple:
        source_df = read_model(warehouse, name)
        sample_df = read_csv(
            warehouse.spark,
            write_csv(source_df.limit(max_rows), output_dir, f"{name}_sample"),
        )
        return name, source_df.count(), sample_df.count(), len(sample_df.columns)

    return create_local_dataframe(
        warehouse.spark,
        map_concurrently(warehouse.spark, export_sample, SAMPLED_OBJECTS),
        "object_name string, source_rows bigint, sample_rows bigint, column_count int",
    )
