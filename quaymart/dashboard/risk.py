"""Order-level risk panels built from the feature mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from quaymart.functions.measures import Bands
from quaymart.operators.ordering import position
from quaymart.operators.reshape import stack_columns
from quaymart.warehouse.marts import TARGET, summarise

# Late-order rate thresholds and their dashboard labels.
RISK_BANDS = Bands(
    {
        0.70: "risk-very-high",
        0.55: "risk-high",
        0.40: "risk-medium",
        0.25: "risk-watch",
    },
    "risk-low",
)

RISK_FEATURES = (
    "customer_segment",
    "shipping_mode",
    "department_name",
    "category_name",
    "order_month",
    "order_day_of_week",
)


def _first_non_null_exprs(*columns: str) -> dict[str, str]:
    return {
        name: f"min_by({name}, if({name} IS NULL, NULL, order_item_id))"
        for name in columns
    }


def order_rollup(features_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate items to one row per order, marked late if any item is late.

    Each attribute takes its first non-null value, ordered by `order_item_id`.
    """
    return summarise(
        features_df,
        *group_cols,
        "order_id",
        order_item_id="min(order_item_id)",
        **_first_non_null_exprs(
            "market", "order_region", "order_country", "customer_segment"
        ),
        **_first_non_null_exprs(
            "department_name", "category_name", "shipping_mode", "order_status"
        ),
        quantity="coalesce(sum(quantity), 0)",
        sales_amount="coalesce(sum(sales_amount), 0)",
        discount_rate="avg(discount_rate)",
        **_first_non_null_exprs("product_unit_price"),
        profit_ratio="avg(profit_ratio)",
        days_for_shipment_scheduled="avg(days_for_shipment_scheduled)",
        **_first_non_null_exprs("order_month", "order_day", "order_day_of_week"),
        target_late_delivery_risk=f"max({TARGET})",
    )


def order_risk_bands(features_df: DataFrame) -> DataFrame:
    """Return the late-order rate per customer segment and per shipping mode, ranked highest first."""
    dimensions = ("customer_segment", "shipping_mode")
    unpivoted_df = stack_columns(
        order_rollup(features_df), dimensions, "dimension", "value", keep=[TARGET]
    )
    rates_df = summarise(
        unpivoted_df.dropna(subset="value"),
        "dimension",
        "value",
        order_count="count(*)",
        risk_rate=f"avg({TARGET})",
    )
    return rates_df.select(
        "*",
        RISK_BANDS.label(col("risk_rate")).alias("risk_band"),
        position(desc("risk_rate"), "value", within=["dimension"]).alias("position"),
    )


def risk_gaps(features_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """For each feature, compute the highest late rate among its values minus the overall late rate."""
    orders_df = order_rollup(features_df, group_cols)
    unpivoted_df = stack_columns(
        orders_df, RISK_FEATURES, "feature", "value", [*group_cols, TARGET], "string"
    )
    counts_df = summarise(
        unpivoted_df,
        *group_cols,
        "feature",
        "value",
        late=f"sum({TARGET})",
        orders="count(*)",
    )
    # Each feature's groups, including null, cover all orders, so their sums give the overall rate.
    rate_expr = "if(value IS NULL, NULL, late / orders)"
    gaps_df = summarise(
        counts_df,
        *group_cols,
        "feature",
        risk_gap=f"max({rate_expr}) - sum(late) / sum(orders)",
        risk_rate=f"avg({rate_expr})",
    )
    return gaps_df.dropna(subset="risk_gap")


def risk_drivers(features_df: DataFrame) -> DataFrame:
    """Rank the order features by descending risk gap."""
    return risk_gaps(features_df).withColumn(
        "position", position(desc("risk_gap"), "feature")
    )
