"""Dashboard panels computed from the delivery mart.

Rates are unweighted means: each mart row counts once, regardless of how many items it aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, concat_ws, desc, expr, lit, when

from quaymart.functions.measures import (
    Bands,
    round_for_comparison,
    share_of_total,
    sum_or_zero,
    sums,
)
from quaymart.operators.ordering import position, top_n
from quaymart.quality.load_rules import ACCEPTED_VALUES
from quaymart.warehouse.marts import MONTH

# Late-rate thresholds and their dashboard labels.
WARNING_THRESHOLD = 0.55
SEVERITY_THRESHOLDS = (0.40, 0.55, 0.75)
MODE_STATUS = Bands({0.75: "Nguy hiểm", 0.50: "Cần cải thiện"}, "Ổn định")

MAX_ACTION_PRIORITIES = 8


def _late_rate() -> Column:
    return avg("late_delivery_rate").alias("late_rate")


def _total_orders() -> Column:
    return sum_or_zero("order_count").alias("total_orders")


def _avg_shipping_days() -> list[Column]:
    return [
        avg("avg_real_shipping_days").alias("avg_real_days"),
        avg("avg_scheduled_shipping_days").alias("avg_scheduled_days"),
    ]


def late_trend(delivery_df: DataFrame) -> DataFrame:
    """Return the monthly late rate for each market, flagging rates above the warning threshold."""
    trend_df = (
        delivery_df.dropna(subset="market").groupBy(MONTH, "market").agg(_late_rate())
    )
    return trend_df.withColumn(
        "above_warning", round_for_comparison("late_rate") > WARNING_THRESHOLD
    )


def aggregate_by_shipping_mode(
    delivery_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    avg_variance = avg("avg_shipping_variance").alias("avg_variance")
    grouped = delivery_df.dropna(subset="shipping_mode").groupBy(
        *group_cols, "shipping_mode"
    )
    return grouped.agg(
        _total_orders(), _late_rate(), *_avg_shipping_days(), avg_variance
    )


def mode_sla(delivery_df: DataFrame) -> DataFrame:
    """Rank shipping modes by descending late rate and assign each a severity and an SLA status."""
    late_rate = round_for_comparison("late_rate")
    return aggregate_by_shipping_mode(delivery_df).select(
        "*",
        sum(
            (late_rate > threshold).cast("int") for threshold in SEVERITY_THRESHOLDS
        ).alias("severity"),
        MODE_STATUS.label(late_rate).alias("sla_status"),
        position(late_rate.desc(), "shipping_mode").alias("position"),
    )


def status_share(delivery_df: DataFrame) -> DataFrame:
    """Return the order count and share of orders for each delivery status."""
    status_counts_df = (
        delivery_df.dropna(subset="delivery_status")
        .groupBy("delivery_status")
        .agg(_total_orders())
    )
    return status_counts_df.withColumn("share", share_of_total("total_orders"))


def market_mode_heatmap(delivery_df: DataFrame) -> DataFrame:
    """Pivot the late rate to one row per market and one column per accepted shipping mode."""

    def late_rate_for_mode(mode: str) -> Column:
        late_rate = avg(when(col("shipping_mode") == mode, col("late_delivery_rate")))
        return coalesce(late_rate, lit(0.0)).alias(mode.lower().replace(" ", "_"))

    grouped = delivery_df.dropna(subset=["market", "shipping_mode"]).groupBy("market")
    return grouped.agg(
        *map(late_rate_for_mode, sorted(ACCEPTED_VALUES["shipping_mode"]))
    )


def shipping_gap(delivery_df: DataFrame) -> DataFrame:
    """Compare actual and scheduled shipping days by month."""
    monthly_df = delivery_df.groupBy(MONTH).agg(*_avg_shipping_days())
    return monthly_df.withColumn("gap_days", expr("avg_real_days - avg_scheduled_days"))


def action_priorities(
    delivery_df: DataFrame, count: int = MAX_ACTION_PRIORITIES
) -> DataFrame:
    """Return the top `count` (market, shipping mode) pairs by late rate, breaking ties by highest sales."""
    group_cols = ["market", "shipping_mode"]
    grouped = delivery_df.dropna(subset=group_cols).groupBy(
        *group_cols, concat_ws(" - ", *group_cols).alias("label")
    )
    metrics_df = grouped.agg(_late_rate(), *sums("total_sales"), _total_orders())
    return top_n(
        metrics_df,
        count,
        round_for_comparison("late_rate").desc(),
        desc("total_sales"),
        *group_cols,
    )
