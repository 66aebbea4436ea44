"""Formatted display tables and assistant briefing text for a batch of sidebar selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from quaymart.dashboard import executive
from quaymart.dashboard.delivery import MODE_STATUS, aggregate_by_shipping_mode
from quaymart.dashboard.filters import FILTER_DIMENSIONS, join_filters
from quaymart.functions import display
from quaymart.functions.measures import Bands, round_for_comparison
from quaymart.operators.ordering import top_n_per_group
from quaymart.operators.reshape import union_all
from quaymart.warehouse.marts import MONTH

# Sidebar label for an unfiltered dimension.
ALL_LABEL = "Tất cả"

BRIEFING_LABELS = {
    "market": "Market",
    "period": "Period",
    "shipping_mode": "Shipping mode",
    "customer_segment": "Customer segment",
    "total_sales": "Sales",
    "total_orders": "Orders",
    "profit_margin": "Profit margin",
    "late_delivery_rate": "Late deliveries",
    "variance": "Days against schedule",
    "risk": "Orders at risk",
    "top_products": "Best products",
    "low_categories": "Weakest categories",
}

TABLE_COLUMNS = (
    "filter_id",
    "panel",
    "name",
    "total_orders",
    "total_customers",
    "total_sales",
    "total_profit",
    "profit_margin",
    "late_rate",
    "avg_real_days",
    "avg_scheduled_days",
    "variance",
    "status",
)


def _fill_not_available(**columns: Column) -> list[Column]:
    return [
        coalesce(column, lit(executive.NOT_AVAILABLE)).alias(name)
        for name, column in columns.items()
    ]


def display_tables(
    delivery_df: DataFrame, summary_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Union the formatted SLA, market and scorecard tables for each filter, with null for missing columns."""

    def format_table(
        metrics_df: DataFrame,
        panel: str,
        name_col: str,
        variance_col: str,
        status_bands: Bands,
        *extra_cols: Column,
    ) -> DataFrame:
        return metrics_df.select(
            "filter_id",
            lit(panel).alias("panel"),
            col(name_col).alias("name"),
            "total_orders",
            *extra_cols,
            *_fill_not_available(
                late_rate=display.format_percent(col("late_rate")),
                variance=display.variance(col(variance_col)),
            ),
            status_bands.label(round_for_comparison("late_rate")).alias("status"),
        )

    group_cols = ["filter_id"]
    filtered_df = join_filters(summary_df, filters_df)
    modes_df = aggregate_by_shipping_mode(
        join_filters(delivery_df, filters_df), group_cols
    )
    markets_df = executive.aggregate_by_market(filtered_df, group_cols)
    months_df = executive.aggregate_by_month(
        filtered_df.dropna(subset=MONTH), group_cols
    )
    months_df = top_n_per_group(
        months_df, group_cols, executive.SCORECARD_MONTHS, desc(MONTH)
    )

    duration_cols = _fill_not_available(
        **{
            name: display.format_days(col(name))
            for name in ("avg_real_days", "avg_scheduled_days")
        }
    )
    business_cols = col("total_customers"), *_fill_not_available(
        total_sales=display.format_dollars(col("total_sales")),
        total_profit=display.format_dollars(col("total_profit")),
        profit_margin=display.format_percent(try_divide("total_profit", "total_sales")),
    )
    return union_all(
        [
            format_table(
                modes_df,
                "dash_mode_sla",
                "shipping_mode",
                "avg_variance",
                MODE_STATUS,
                *duration_cols,
            ),
            format_table(
                markets_df,
                "dash_market_summary",
                "market",
                "avg_shipping_variance",
                executive.MARKET_STATUS,
                *business_cols,
            ),
            format_table(
                months_df,
                "dash_monthly_scorecard",
                MONTH,
                "avg_shipping_variance",
                executive.MONTH_STATUS,
                *business_cols,
            ),
        ]
    ).select(*TABLE_COLUMNS)


def assistant_briefing(
    kpis_df: DataFrame, context_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Format each filter's selection, `filtered_kpis` and `assistant_context` as text, plus a combined `briefing`."""

    def concat_entries(section: str, entry: Column) -> Column:
        entries = collect_list(
            when(col("section") == section, struct("position", entry.alias("entry")))
        )
        return when(size(entries) > 0, array_join(sort_array(entries)["entry"], "; "))

    name = col("name")
    sales = display.format_dollars(col("total_sales"))
    quantity = display.format_integer(col("total_quantity"))
    category_entry = display.formatted(
        "%s (doanh thu %s, qty %s)", name, sales, quantity
    )
    sections_df = context_df.groupBy("filter_id").agg(
        concat_entries("top_product", display.formatted("%s (%s)", name, sales)).alias(
            "top_products"
        ),
        concat_entries("low_category", category_entry).alias("low_categories"),
    )
    risk_counts = (
        display.format_integer(col(count_col))
        for count_col in ("ml_risk_count", "ml_orders")
    )
    formatted_df = (
        filters_df.join(kpis_df, "filter_id")
        .join(sections_df, "filter_id", "left")
        .select(
            *sections_df.columns,
            *(
                coalesce(dimension, lit(ALL_LABEL)).alias(dimension)
                for dimension in FILTER_DIMENSIONS
            ),
            expr("date_from || ' → ' || date_to AS period"),
            *_fill_not_available(
                total_sales=display.format_compact_dollars(col("total_sales")),
                total_orders=display.format_integer(col("total_orders")),
                profit_margin=display.format_percent(col("profit_margin")),
                late_delivery_rate=display.format_percent(col("late_delivery_rate")),
                variance=display.variance(
                    col("avg_shipping_variance"), executive.DAYS_UNIT
                ),
                risk=display.formatted(
                    "%s (%s/%s đơn có rủi ro)",
                    display.format_percent(col("ml_risk_rate")),
                    *risk_counts,
                ),
            ),
        )
    )
    lines = (
        concat(lit(f"{label}: "), column) for column, label in BRIEFING_LABELS.items()
    )
    return formatted_df.select(
        "filter_id", *BRIEFING_LABELS, concat_ws("\n", *lines).alias("briefing")
    )
