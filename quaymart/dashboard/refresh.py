"""Dashboard panel registry and the jobs that write the panels to Parquet."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymart.dashboard import delivery, executive, risk, sales, selections, wording
from quaymart.dashboard.filters import Selection, filter_options
from quaymart.operators.concurrency import map_concurrently
from quaymart.sources.catalog import GOLD, Warehouse
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import (
    DELIVERY_MART,
    EXECUTIVE_MART,
    FEATURE_MART,
    KPI_MART,
    MARTS,
    SALES_MART,
)

DEFAULT_SELECTION = Selection()

# Panels filtered by the sidebar selection: name -> (builder, source mart).
PANELS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "dash_order_risk_bands": (risk.order_risk_bands, FEATURE_MART),
    "dash_risk_drivers": (risk.risk_drivers, FEATURE_MART),
    "dash_kpi_cards": (executive.kpi_cards, KPI_MART),
    "dash_late_trend": (delivery.late_trend, DELIVERY_MART),
    "dash_mode_sla": (delivery.mode_sla, DELIVERY_MART),
    "dash_status_share": (delivery.status_share, DELIVERY_MART),
    "dash_market_mode_heatmap": (delivery.market_mode_heatmap, DELIVERY_MART),
    "dash_shipping_gap": (delivery.shipping_gap, DELIVERY_MART),
    "dash_action_priorities": (delivery.action_priorities, DELIVERY_MART),
    "dash_market_sales_trend": (sales.market_sales_trend, SALES_MART),
    "dash_margin_vs_discount": (sales.margin_vs_discount, SALES_MART),
    "dash_category_tree": (sales.category_tree, SALES_MART),
    "dash_top_products": (sales.top_products, SALES_MART),
    "dash_market_summary": (executive.market_summary, EXECUTIVE_MART),
    "dash_market_risk_orders": (executive.market_risk_orders, EXECUTIVE_MART),
    "dash_monthly_financials": (executive.monthly_financials, EXECUTIVE_MART),
    "dash_health_flags": (executive.health_flags, EXECUTIVE_MART),
    "dash_monthly_scorecard": (executive.monthly_scorecard, EXECUTIVE_MART),
}

# Panels precomputed for all saved selections in one batch: name -> (builder, source marts).
SELECTION_PANELS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "dash_insight_summary": (
        selections.insight_summary,
        [DELIVERY_MART, SALES_MART, EXECUTIVE_MART, FEATURE_MART],
    ),
    "dash_filtered_kpis": (selections.filtered_kpis, [EXECUTIVE_MART, FEATURE_MART]),
    "dash_assistant_context": (selections.assistant_context, [SALES_MART]),
    "dash_display_tables": (wording.display_tables, [DELIVERY_MART, EXECUTIVE_MART]),
}


def refresh_panels(
    warehouse: Warehouse, output_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute every panel from the gold marts and write it as Parquet to `<output_dir>/<panel>`."""
    marts = {name: warehouse.table(GOLD, name) for name in MARTS}
    filtered_marts = {name: selection.keep(mart_df) for name, mart_df in marts.items()}
    builders = {
        name: partial(builder, filtered_marts[mart])
        for name, (builder, mart) in PANELS.items()
    }
    builders["dash_filter_options"] = partial(
        filter_options, marts[DELIVERY_MART], marts[SALES_MART]
    )
    return _write_panels(warehouse.spark, builders, output_dir)


def refresh_selections(
    warehouse: Warehouse, filters_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write KPIs, badges, insights and the assistant briefing as Parquet for every row of `filters_df`."""
    spark = warehouse.spark
    builders = {
        name: partial(
            builder, *(warehouse.table(GOLD, mart) for mart in marts), filters_df
        )
        for name, (builder, marts) in SELECTION_PANELS.items()
    }
    stats_df = _write_panels(spark, builders, output_dir)
    kpis_df, context_df = (
        spark.read.parquet(f"{output_dir}/dash_{name}")
        for name in ("filtered_kpis", "assistant_context")
    )
    derived_builders = {
        "dash_kpi_badges": partial(selections.kpi_badges, kpis_df),
        "dash_assistant_briefing": partial(
            wording.assistant_briefing, kpis_df, context_df, filters_df
        ),
    }
    return stats_df.union(_write_panels(spark, derived_builders, output_dir))


def _write_panels(
    spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    def write_panel(name: str) -> tuple:
        builders[name]().write.parquet(f"{output_dir}/{name}", mode="overwrite")
        written_df = spark.read.parquet(f"{output_dir}/{name}")
        return name, written_df.count(), len(written_df.columns)

    return create_local_dataframe(
        spark,
        map_concurrently(spark, write_panel, builders),
        "panel string, row_count bigint, column_count int",
    )
