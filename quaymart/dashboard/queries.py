"""Compute individual dashboard panels from the tables in a data directory, without a prebuilt warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quaymart.dashboard import (
    delivery,
    executive,
    filters,
    replies,
    risk,
    sales,
    selections,
    wording,
)
from quaymart.dashboard.refresh import DEFAULT_SELECTION, refresh_panels
from quaymart.operators.concurrency import map_concurrently
from quaymart.operators.sizing import materialize
from quaymart.sources.catalog import GOLD, ORDERS_RAW, Warehouse
from quaymart.sources.storage import run_folder
from quaymart.sources.tables import read_table
from quaymart.warehouse.marts import (
    DELIVERY_MART,
    EXECUTIVE_MART,
    FEATURE_MART,
    KPI_MART,
    MARTS,
    SALES_MART,
)
from quaymart.warehouse.queries import compute_mart
from quaymart.warehouse.star import dimensions_from_bronze, items_from_bronze


def _compute_default_view(
    spark: SparkSession,
    data_dir: str,
    mart_name: str,
    only: Sequence[str] | None = None,
) -> DataFrame:
    return DEFAULT_SELECTION.keep(
        compute_mart(spark, data_dir, mart_name, only), is_stored=False
    )


def _compute_marts(
    spark: SparkSession, data_dir: str, *mart_names: str
) -> list[DataFrame]:
    """Compute several marts, materializing their shared dimensions once."""
    raw_df = read_table(spark, data_dir, ORDERS_RAW)
    required_dims = dimensions_from_bronze(
        raw_df,
        [attribute for name in mart_names for attribute in MARTS[name].attributes],
    )
    materialized_dims = dict(
        zip(
            required_dims,
            map_concurrently(spark, materialize, required_dims.values()),
            strict=True,
        )
    )
    return map_concurrently(
        spark,
        lambda name: MARTS[name].from_bronze(raw_df, dimensions=materialized_dims),
        mart_names,
    )


def _read_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_filters")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and every panel of the default view, and return the size of each panel."""
    warehouse = Warehouse.for_one_run(spark)
    raw_df = read_table(spark, data_dir, ORDERS_RAW)
    map_concurrently(
        spark,
        lambda name: warehouse.replace_table(
            GOLD, name, MARTS[name].from_bronze(raw_df)
        ),
        MARTS,
    )
    return refresh_panels(warehouse, run_folder(spark, "dashboard"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter values and date bounds available in the sidebar."""
    return filters.filter_options(
        compute_mart(spark, data_dir, DELIVERY_MART, only=["market", "shipping_mode"]),
        compute_mart(spark, data_dir, SALES_MART, only=["customer_segment"]),
    )


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved filter."""
    marts = _compute_marts(spark, data_dir, EXECUTIVE_MART, FEATURE_MART)
    return selections.filtered_kpis(*marts, _read_filters(spark, data_dir))


def kpi_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted KPIs and their ratings for each saved filter."""
    return selections.kpi_badges(filtered_kpis(spark, data_dir))


def summary_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's displayed order count, customer count and late rate with the exact values."""
    mart = MARTS[EXECUTIVE_MART]
    items_df = items_from_bronze(
        read_table(spark, data_dir, ORDERS_RAW), mart.attributes
    )
    items_df = DEFAULT_SELECTION.keep(items_df, is_stored=False)
    return executive.summary_bias(mart.compute(items_df), items_df)


def insight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst shipping mode, top segments and markets, and top risk factor for each saved filter."""
    marts = _compute_marts(
        spark, data_dir, DELIVERY_MART, SALES_MART, EXECUTIVE_MART, FEATURE_MART
    )
    return selections.insight_summary(*marts, _read_filters(spark, data_dir))


def assistant_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products and worst-performing categories for each saved filter."""
    sales_df = compute_mart(spark, data_dir, SALES_MART)
    return selections.assistant_context(sales_df, _read_filters(spark, data_dir))


def assistant_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the assistant's full data briefing as text for each saved filter."""
    summary_df, features_df, sales_df = _compute_marts(
        spark, data_dir, EXECUTIVE_MART, FEATURE_MART, SALES_MART
    )
    filters_df = _read_filters(spark, data_dir)
    kpis_df = selections.filtered_kpis(summary_df, features_df, filters_df)
    return wording.assistant_briefing(
        kpis_df, selections.assistant_context(sales_df, filters_df), filters_df
    )


def display_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted SLA, market and scorecard tables for each saved filter."""
    delivery_df, summary_df = _compute_marts(
        spark, data_dir, DELIVERY_MART, EXECUTIVE_MART
    )
    return wording.display_tables(
        delivery_df, materialize(summary_df), _read_filters(spark, data_dir)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order and customer counts for each saved filter."""
    raw_df = read_table(spark, data_dir, ORDERS_RAW)
    items_df = items_from_bronze(raw_df, ["customer_key", *filters.FILTER_DIMENSIONS])
    return selections.distinct_counts(
        selections.distinct_count_sketches(items_df), _read_filters(spark, data_dir)
    )


def order_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature mart to one row per order."""
    return risk.order_rollup(compute_mart(spark, data_dir, FEATURE_MART))


def split_reply_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each assistant reply into an answer and up to three follow-up questions."""
    return replies.split_followups(read_table(spark, data_dir, "chat_replies"))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs formatted as dashboard cards."""
    return executive.kpi_cards(_compute_default_view(spark, data_dir, KPI_MART))


def late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly late rate for each market."""
    return delivery.late_trend(_compute_default_view(spark, data_dir, DELIVERY_MART))


def mode_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA status of each shipping mode."""
    return delivery.mode_sla(_compute_default_view(spark, data_dir, DELIVERY_MART))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share of orders for each delivery status."""
    return delivery.status_share(_compute_default_view(spark, data_dir, DELIVERY_MART))


def market_mode_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate by market and shipping mode."""
    return delivery.market_mode_heatmap(
        _compute_default_view(spark, data_dir, DELIVERY_MART)
    )


def shipping_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled shipping days by month."""
    return delivery.shipping_gap(_compute_default_view(spark, data_dir, DELIVERY_MART))


def action_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight (market, shipping mode) pairs with the highest late rate."""
    return delivery.action_priorities(
        _compute_default_view(spark, data_dir, DELIVERY_MART)
    )


def order_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-level risk by customer segment and by shipping mode."""
    return risk.order_risk_bands(_compute_default_view(spark, data_dir, FEATURE_MART))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank order attributes by how far the late rate of their riskiest value exceeds the overall rate."""
    return risk.risk_drivers(_compute_default_view(spark, data_dir, FEATURE_MART))


def market_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for each market."""
    return sales.market_sales_trend(
        _compute_default_view(spark, data_dir, SALES_MART, only=["market"])
    )


def margin_vs_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare margin and discount by customer segment and by category."""
    return sales.margin_vs_discount(_compute_default_view(spark, data_dir, SALES_MART))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by department and category."""
    return sales.category_tree(
        _compute_default_view(
            spark, data_dir, SALES_MART, only=["department_name", "category_name"]
        )
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 best-selling products."""
    return sales.top_products(
        _compute_default_view(spark, data_dir, SALES_MART, only=["product_name"])
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, sales share, profit margin and late rate for each market."""
    return executive.market_summary(
        _compute_default_view(spark, data_dir, EXECUTIVE_MART)
    )


def market_risk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by market and delivery risk level."""
    return executive.market_risk_orders(
        _compute_default_view(spark, data_dir, EXECUTIVE_MART, only=["market"])
    )


def monthly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, profit, cost, late rate and shipping variance."""
    return executive.monthly_financials(
        _compute_default_view(spark, data_dir, EXECUTIVE_MART, only=["market"])
    )


def health_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share of orders for each business health flag."""
    return executive.health_flags(
        _compute_default_view(spark, data_dir, EXECUTIVE_MART, only=["market"])
    )


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the management scorecard for the 24 most recent months."""
    return executive.monthly_scorecard(
        _compute_default_view(spark, data_dir, EXECUTIVE_MART)
    )
