"""Dashboard panels built from the sales mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, grouping, try_divide, when

from quaymart.functions.dates import month_start
from quaymart.functions.measures import (
    round_for_comparison,
    ratio_or_zero,
    sum_or_zero,
    sums,
)
from quaymart.operators.ordering import top_n
from quaymart.operators.reshape import stack_columns
from quaymart.warehouse.marts import MONTH

TOP_PRODUCTS = 15


def market_sales_trend(sales: DataFrame) -> DataFrame:
    """Return monthly sales per market."""
    trend_df = (
        sales.dropna(subset="market").groupBy(MONTH, "market").agg(*sums("total_sales"))
    )
    return trend_df.selectExpr(
        MONTH, "market", f"{month_start(MONTH)} AS month_start", "total_sales"
    )


def margin_vs_discount(
    sales: DataFrame,
    dimensions: Sequence[str] = ("customer_segment", "category_name"),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return sales, profit margin and unweighted mean discount for each value of each dimension."""
    measures = ["total_sales", "total_profit", "avg_discount_rate"]
    unpivoted_df = stack_columns(
        sales, dimensions, "dimension", "value", keep=[*within, *measures]
    )
    margin = ratio_or_zero(sum_or_zero("total_profit"), F.sum("total_sales"))
    return (
        unpivoted_df.dropna(subset="value")
        .groupBy(*within, "dimension", "value")
        .agg(
            *sums("total_sales"),
            margin.alias("profit_margin"),
            avg("avg_discount_rate").alias("avg_discount"),
        )
    )


def category_tree(sales: DataFrame) -> DataFrame:
    """Return categories with positive sales, plus department subtotals over those categories."""
    hierarchy = ["department_name", "category_name"]
    categories_df = (
        sales.dropna(subset=hierarchy).groupBy(*hierarchy).agg(*sums("total_sales"))
    )
    level = when(grouping("category_name") == 1, "department").otherwise("category")
    grouped = categories_df.filter("total_sales > 0").groupingSets(
        [hierarchy, hierarchy[:1]], *hierarchy
    )
    return grouped.agg(level.alias("level"), *sums("total_sales")).select(
        "level", *hierarchy, "total_sales"
    )


def top_products(sales: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `count` products by sales, with their profit and margin."""
    grouped = sales.dropna(subset="product_name").groupBy("product_name")
    totals_df = grouped.agg(*sums("total_sales", "total_profit"))
    top_df = top_n(
        totals_df, count, round_for_comparison("total_sales", 4).desc(), "product_name"
    )
    return top_df.withColumn("profit_margin", try_divide("total_profit", "total_sales"))
