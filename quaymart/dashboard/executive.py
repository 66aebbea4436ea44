"""Dashboard panels computed from the executive summary and KPI marts.

Order and customer totals sum the summary's distinct counts, so each is counted once per month and
market; `selections.distinct_counts` estimates the true distinct counts. Rates are unweighted means.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from quaymart.functions import display
from quaymart.functions.measures import (
    Bands,
    round_for_comparison,
    means,
    ratio_or_zero,
    share_of_total,
    sums,
)
from quaymart.operators.ordering import top_n
from quaymart.warehouse.marts import (
    CUSTOMER_COUNT,
    LATE_RATE,
    MONTH,
    ORDER_COUNT,
    summarise,
)

# Late-rate thresholds and their dashboard labels.
MARKET_STATUS = Bands({0.58: "Cao", 0.50: "TB"}, "Tốt")
MONTH_STATUS = Bands({0.58: "Rủi ro", 0.50: "Cần theo dõi"}, "Ổn định")

SCORECARD_MONTHS = 24
NOT_AVAILABLE = "N/A"
DAYS_UNIT = " ngày"

CARD_FORMATS = {
    "total_orders": display.format_integer,
    "total_order_items": display.format_integer,
    "total_customers": display.format_integer,
    "total_products": display.format_integer,
    "total_sales": display.format_compact_dollars,
    "total_profit": display.format_compact_dollars,
    "total_cost": display.format_compact_dollars,
    "profit_margin": display.format_percent,
    "late_order_items": display.format_integer,
    "late_delivery_rate": display.format_percent,
    "avg_shipping_days_real": partial(display.format_days, unit=DAYS_UNIT),
    "avg_shipping_days_scheduled": partial(display.format_days, unit=DAYS_UNIT),
    "avg_shipping_variance": partial(display.format_days, unit="d"),
}


def kpi_cards(kpis_df: DataFrame) -> DataFrame:
    """Unpivot the KPIs to one row per metric, with its value and formatted display text."""

    def build_card(metric: str) -> Column:
        value = col(metric).cast("double")
        display_text = coalesce(CARD_FORMATS[metric](value), lit(NOT_AVAILABLE))
        return struct(
            lit(metric).alias("metric"),
            value.alias("value"),
            display_text.alias("display"),
        )

    return kpis_df.select(inline(array(*map(build_card, CARD_FORMATS))))


def _business_metrics() -> list[Column]:
    return [
        *sums("total_orders", "total_customers", "total_sales", "total_profit"),
        avg("late_delivery_rate").alias("late_rate"),
        *means("avg_shipping_variance"),
    ]


def aggregate_by_market(
    summary_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return (
        summary_df.dropna(subset="market")
        .groupBy(*group_cols, "market")
        .agg(*_business_metrics())
    )


def aggregate_by_month(
    summary_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return summary_df.groupBy(*group_cols, MONTH).agg(*_business_metrics())


def market_summary(summary_df: DataFrame) -> DataFrame:
    """Return volume, sales share, profit margin and late rate for each market."""
    return aggregate_by_market(summary_df).select(
        "*",
        share_of_total("total_sales").alias("sales_share"),
        ratio_or_zero(col("total_profit"), col("total_sales")).alias("profit_margin"),
        MARKET_STATUS.label(round_for_comparison("late_rate")).alias("sla_status"),
    )


def market_risk_orders(summary_df: DataFrame) -> DataFrame:
    """Return order counts by market and monthly delivery risk level."""
    grouped = summary_df.dropna(subset="market").groupBy(
        "market", "delivery_risk_level"
    )
    return grouped.agg(*sums("total_orders"))


def monthly_financials(summary_df: DataFrame) -> DataFrame:
    """Return monthly sales, profit, cost, late rate and shipping variance across all markets."""
    return summary_df.groupBy(MONTH).agg(
        *sums("total_sales", "total_profit", "total_cost"),
        *means("late_delivery_rate", "avg_shipping_variance"),
    )


def health_flags(summary_df: DataFrame) -> DataFrame:
    """Return the order count and share of orders for each health flag (assigned per month and market)."""
    flag_counts_df = summary_df.groupBy("business_health_flag").agg(
        *sums("total_orders")
    )
    return flag_counts_df.withColumn("share", share_of_total("total_orders"))


def monthly_scorecard(
    summary_df: DataFrame, months: int = SCORECARD_MONTHS
) -> DataFrame:
    """Return metrics for the most recent months, including profit margin and late-rate status."""
    monthly_df = aggregate_by_month(summary_df)
    return top_n(monthly_df, months, desc(MONTH)).select(
        MONTH,
        "position",
        *monthly_df.columns[1:],
        try_divide("total_profit", "total_sales").alias("profit_margin"),
        MONTH_STATUS.label(round_for_comparison("late_rate")).alias("status"),
    )


def summary_bias(summary_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compare each market's dashboard metrics with exact values computed from the same order items.

    This measures the bias introduced by summing monthly distinct counts and averaging monthly rates.
    """
    dashboard_df = aggregate_by_market(summary_df).selectExpr(
        "market",
        "total_orders AS shown_orders",
        "total_customers AS shown_customers",
        "late_rate AS shown_late_rate",
    )
    exact_df = summarise(
        items_df,
        "market",
        true_orders=ORDER_COUNT,
        true_customers=CUSTOMER_COUNT,
        true_late_rate=LATE_RATE,
    )
    return dashboard_df.join(exact_df, "market")
