"""Metrics for a batch of sidebar selections, computed with a single scan of each mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct, when

from quaymart.dashboard.delivery import aggregate_by_shipping_mode
from quaymart.dashboard.executive import NOT_AVAILABLE, aggregate_by_market
from quaymart.dashboard.filters import (
    FILTER_DIMENSIONS,
    choices,
    join_filter_choices,
    join_filters,
)
from quaymart.dashboard.risk import order_rollup, risk_gaps
from quaymart.dashboard.sales import margin_vs_discount
from quaymart.functions import display
from quaymart.functions.measures import (
    Bands,
    round_for_comparison,
    means,
    ratio_or_zero,
    sum_or_zero,
    sums,
)
from quaymart.operators.ordering import top_n_per_group
from quaymart.operators.reshape import stack_columns
from quaymart.warehouse.marts import MONTH, TARGET, summarise

# Late-rate thresholds for a selection and their dashboard labels.
LATE_RATING = Bands({0.55: "Cao", 0.40: "TB"}, "Tốt")

BRIEFING_PRODUCTS = 5
BRIEFING_CATEGORIES = 3

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def filtered_kpis(
    summary_df: DataFrame, features_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Compute the KPIs for each filter. All KPIs are 0 for a filter that matches no rows."""
    business_df = (
        join_filters(summary_df, filters_df)
        .groupBy("filter_id")
        .agg(
            *sums(
                "total_orders",
                "total_customers",
                "total_sales",
                "total_profit",
                "total_cost",
            ),
            ratio_or_zero(sum_or_zero("total_profit"), F.sum("total_sales")).alias(
                "profit_margin"
            ),
            *means("late_delivery_rate", "avg_shipping_days", "avg_shipping_variance"),
        )
    )
    risk_df = summarise(
        order_rollup(join_filter_choices(features_df, filters_df), ["choices"]),
        "choices",
        ml_orders="count(*)",
        ml_risk_count=f"sum({TARGET})",
        ml_risk_rate=f"avg({TARGET})",
    )
    kpis_df = filters_df.select("filter_id", choices()).join(
        business_df, "filter_id", "left"
    )
    return kpis_df.join(risk_df, "choices", "left").selectExpr(
        "filter_id",
        *(
            f"if(total_orders IS NULL, 0, {name}) AS {name}"
            for name in business_df.columns[1:]
        ),
        *(f"coalesce({name}, 0) AS {name}" for name in risk_df.columns[1:]),
    )


def kpi_badges(kpis_df: DataFrame) -> DataFrame:
    """Format and rate the `filtered_kpis` output for the dashboard header and the assistant briefing."""
    variance = round_for_comparison("avg_shipping_variance")
    late_rate = round_for_comparison("late_delivery_rate")
    return kpis_df.select(
        "filter_id",
        display.format_compact_dollars(col("total_sales")).alias("sales"),
        display.format_integer(col("total_orders").cast("double")).alias("orders"),
        display.format_percent(col("profit_margin")).alias("margin"),
        display.format_percent(late_rate).alias("late_rate"),
        LATE_RATING.label(late_rate).alias("late_rating"),
        display.format_signed_days(variance).alias("shipping_variance"),
        display.format_percent(1 - col("ml_risk_rate")).alias("safe_orders"),
    ).fillna(NOT_AVAILABLE)


def _top_by(
    value_col: str, measure_col: str, tiebreak_col: str, lowest: bool = False
) -> Column:
    """Return `value_col` from the row with the highest (or lowest) `measure_col`.

    Nulls sort last, and ties are broken by `tiebreak_col`.
    """
    sort_key = (
        round_for_comparison(measure_col)
        if lowest
        else -round_for_comparison(measure_col)
    )
    return min_by(value_col, struct(isnull(measure_col), sort_key, tiebreak_col))


def insight_summary(
    delivery_df: DataFrame,
    sales: DataFrame,
    summary_df: DataFrame,
    features_df: DataFrame,
    filters_df: DataFrame,
) -> DataFrame:
    """Return the worst shipping mode, top segments and markets, and top risk driver for each filter."""
    group_cols = ["filter_id"]
    modes_df = (
        aggregate_by_shipping_mode(join_filters(delivery_df, filters_df), group_cols)
        .groupBy(group_cols)
        .agg(
            _top_by("shipping_mode", "late_rate", "shipping_mode").alias("worst_mode"),
            _top_by("late_rate", "late_rate", "shipping_mode").alias("worst_mode_rate"),
        )
    )
    segments_df = margin_vs_discount(
        join_filters(sales, filters_df), ["customer_segment"], group_cols
    )
    segments_df = segments_df.groupBy(group_cols).agg(
        _top_by("value", "profit_margin", "value").alias("top_margin_segment"),
        _top_by("value", "avg_discount", "value").alias("top_discount_segment"),
    )
    markets_df = (
        aggregate_by_market(join_filters(summary_df, filters_df), group_cols)
        .groupBy(group_cols)
        .agg(
            _top_by("market", "total_sales", "market").alias("top_revenue_market"),
            _top_by("market", "late_rate", "market", lowest=True).alias(
                "lowest_late_market"
            ),
        )
    )
    drivers_df = (
        risk_gaps(join_filter_choices(features_df, filters_df), ["choices"])
        .groupBy("choices")
        .agg(_top_by("feature", "risk_gap", "feature").alias("top_risk_driver"))
    )

    insights_df = filters_df.select("filter_id", choices())
    for top_df in (modes_df, segments_df, markets_df, drivers_df):
        insights_df = insights_df.join(top_df, top_df.columns[0], "left")
    return (
        insights_df.drop("choices").fillna(NOT_AVAILABLE).fillna(0.0, "worst_mode_rate")
    )


def assistant_context(sales: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each filter's top products and bottom categories by sales, for the assistant briefing."""
    sections = {"product_name": "top_product", "category_name": "low_category"}
    measures = ["total_sales", "total_quantity"]
    filtered_df = join_filters(sales, filters_df).withColumnsRenamed(sections)
    unpivoted_df = stack_columns(
        filtered_df,
        list(sections.values()),
        "section",
        "name",
        ["filter_id", *measures],
    )
    totals_df = (
        unpivoted_df.dropna(subset="name")
        .groupBy("filter_id", "section", "name")
        .agg(*sums(*measures))
    )

    is_product = col("section") == "top_product"
    sort_key = round_for_comparison("total_sales", 4) * when(is_product, -1).otherwise(
        1
    )
    max_rows = max(BRIEFING_PRODUCTS, BRIEFING_CATEGORIES)
    ranked_df = top_n_per_group(
        totals_df, ["filter_id", "section"], max_rows, sort_key, "name"
    )
    section_limit = when(is_product, BRIEFING_PRODUCTS).otherwise(BRIEFING_CATEGORIES)
    return ranked_df.filter(col("position") <= section_limit).select(
        "filter_id", "section", "position", "name", *measures
    )


def distinct_count_sketches(items_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of orders and customers per month, market, shipping mode and segment.

    Unlike distinct counts, sketches are mergeable, so this small table can serve any selection.
    """
    return summarise(
        items_df,
        MONTH,
        *FILTER_DIMENSIONS,
        item_count="count(*)",
        orders=f"hll_sketch_agg(order_id, {_SKETCH_BITS})",
        customers=f"hll_sketch_agg(customer_key, {_SKETCH_BITS})",
    )


def distinct_counts(sketches_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return the exact item count and approximate distinct order and customer counts for each filter."""
    counts_df = summarise(
        join_filters(sketches_df, filters_df),
        "filter_id",
        item_count="sum(item_count)",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )
    return (
        filters_df.select("filter_id")
        .join(counts_df, "filter_id", "left")
        .fillna(0, counts_df.columns[1:])
    )
