"""The five data marts, each an aggregation or projection of the order-item fact table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from quaymart.functions.measures import Bands
from quaymart.sources.schemas import TABLE_SCHEMAS
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse import star

MONTH = "order_year_month"
TARGET = "target_late_delivery_risk"

# Features available to the late-delivery model at order time.
CATEGORICAL_INPUTS = (
    "market",
    "order_region",
    "order_country",
    "customer_segment",
    "department_name",
    "category_name",
    "product_name",
    "shipping_mode",
    "order_status",
)
NUMERIC_INPUTS = (
    "quantity",
    "sales_amount",
    "discount_amount",
    "discount_rate",
    "product_unit_price",
    "profit_ratio",
    "days_for_shipment_scheduled",
    "order_month",
    "order_day",
    "order_day_of_week",
)
MODEL_INPUTS = CATEGORICAL_INPUTS + NUMERIC_INPUTS
FEATURE_MART_COLUMNS = ("order_item_id", "order_id", *MODEL_INPUTS, TARGET)

DELIVERY_RISK_BANDS = Bands(
    {0.60: "High delivery risk", 0.45: "Medium delivery risk"},
    "Low delivery risk",
    inclusive=True,
)

_DELIVERY_ATTRIBUTES = (
    "market",
    "order_region",
    "order_country",
    "shipping_mode",
    "delivery_status",
)
_SALES_ATTRIBUTES = (
    "market",
    "customer_segment",
    "department_name",
    "category_name",
    "product_name",
)

# Measures shared across marts; each mart applies its own aliases.
ORDER_COUNT = "count(DISTINCT order_id)"
ITEM_COUNT = "count(*)"
CUSTOMER_COUNT = "count(DISTINCT customer_key)"
SALES = "sum(sales_amount)"
PROFIT = "sum(profit_amount)"
COST = "sum(total_cost)"
MARGIN = f"try_divide({PROFIT}, {SALES})"
LATE_ITEM_COUNT = "count_if(is_late_delivery = 1)"
LATE_RATE = f"try_divide({LATE_ITEM_COUNT}, {ITEM_COUNT})"
AVG_ACTUAL_DAYS = "avg(days_for_shipping_real)"
AVG_SCHEDULED_DAYS = "avg(days_for_shipment_scheduled)"
AVG_SHIPPING_VARIANCE = "avg(shipping_variance)"


def summarise(items: DataFrame, *keys: str, **measures: str) -> DataFrame:
    return items.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in measures.items())
    )


def supply_chain_kpi(items: DataFrame) -> DataFrame:
    """Aggregate business-wide KPIs into a single row."""
    return summarise(
        items,
        total_orders=ORDER_COUNT,
        total_order_items=ITEM_COUNT,
        total_customers=CUSTOMER_COUNT,
        total_products="count(DISTINCT product_key)",
        total_sales=SALES,
        total_profit=PROFIT,
        total_cost=COST,
        profit_margin=MARGIN,
        late_order_items=LATE_ITEM_COUNT,
        late_delivery_rate=LATE_RATE,
        avg_shipping_days_real=AVG_ACTUAL_DAYS,
        avg_shipping_days_scheduled=AVG_SCHEDULED_DAYS,
        avg_shipping_variance=AVG_SHIPPING_VARIANCE,
    )


def delivery_performance(items: DataFrame) -> DataFrame:
    """Aggregate delivery performance by month, destination, shipping mode and delivery status."""
    return summarise(
        items,
        MONTH,
        *_DELIVERY_ATTRIBUTES,
        order_count=ORDER_COUNT,
        order_item_count=ITEM_COUNT,
        late_item_count=LATE_ITEM_COUNT,
        on_time_item_count="sum(is_on_time_delivery)",
        advance_shipping_item_count="sum(is_advance_shipping)",
        canceled_item_count="sum(is_shipping_canceled)",
        late_delivery_rate=LATE_RATE,
        avg_real_shipping_days=AVG_ACTUAL_DAYS,
        avg_scheduled_shipping_days=AVG_SCHEDULED_DAYS,
        avg_shipping_variance=AVG_SHIPPING_VARIANCE,
        total_sales=SALES,
        total_profit=PROFIT,
    )


def sales_profitability(items: DataFrame) -> DataFrame:
    """Aggregate sales, profit and discount by month, market, customer segment and product."""
    return summarise(
        items,
        MONTH,
        *_SALES_ATTRIBUTES,
        order_count=ORDER_COUNT,
        order_item_count=ITEM_COUNT,
        total_quantity="sum(quantity)",
        total_sales=SALES,
        total_profit=PROFIT,
        total_cost=COST,
        profit_margin=MARGIN,
        avg_sales_per_item="avg(sales_amount)",
        avg_discount_rate="avg(discount_rate)",
        avg_profit_ratio="avg(profit_ratio)",
    )


def ml_delivery_risk_features(items: DataFrame) -> DataFrame:
    """Select the model features and label for every labelled item."""
    labelled_df = items.withColumnRenamed("late_delivery_risk", TARGET).dropna(
        subset=TARGET
    )
    return labelled_df.select(*FEATURE_MART_COLUMNS)


def executive_summary(items: DataFrame) -> DataFrame:
    """Aggregate KPIs by month and market, adding a delivery risk level and a business health flag."""
    kpis = summarise(
        items,
        MONTH,
        "market",
        total_orders=ORDER_COUNT,
        total_order_items=ITEM_COUNT,
        total_customers=CUSTOMER_COUNT,
        total_sales=SALES,
        total_profit=PROFIT,
        total_cost=COST,
        late_delivery_rate=LATE_RATE,
        avg_shipping_days=AVG_ACTUAL_DAYS,
        avg_shipping_variance=AVG_SHIPPING_VARIANCE,
    )
    health_flag = (
        when(col("total_profit") < 0, "Negative profit")
        .when(col("total_sales") != 0, "Normal")
        .otherwise("No sales")
    )
    risk_level = DELIVERY_RISK_BANDS.label(col("late_delivery_rate"))
    return kpis.withColumns(
        {"delivery_risk_level": risk_level, "business_health_flag": health_flag}
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition: its transformation of order items and the dimension attributes it requires."""

    compute: Callable[[DataFrame], DataFrame]
    attributes: tuple[str, ...]

    def from_bronze(
        self,
        raw_df: DataFrame,
        only: Sequence[str] | None = None,
        dimensions: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Compute the mart directly from bronze, without a persisted star schema.

        Callers that just sum rows can list the attributes they need in `only`. The rest are set to
        null, which skips their dimension lookups and aggregates to a coarser grain.
        """
        required_attributes = self.attributes if only is None else only
        null_columns = {
            name: lit(None).cast("string")
            for name in self.attributes
            if name not in required_attributes
        }
        return self.compute(
            star.items_from_bronze(raw_df, required_attributes, dimensions).withColumns(
                null_columns
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Compute the mart on empty input, giving a DataFrame with the mart's schema."""
        return self.from_bronze(
            create_local_dataframe(spark, [], TABLE_SCHEMAS["orders_raw"])
        )

    def from_star(self, read_gold_table: Callable[[str], DataFrame]) -> DataFrame:
        return self.compute(star.items_from_star(read_gold_table, self.attributes))


KPI_MART = "mart_supply_chain_kpi"
DELIVERY_MART = "mart_delivery_performance"
SALES_MART = "mart_sales_profitability"
FEATURE_MART = "mart_ml_delivery_risk_features"
EXECUTIVE_MART = "mart_executive_summary"

MARTS = {
    KPI_MART: Mart(supply_chain_kpi, ("customer_key",)),
    DELIVERY_MART: Mart(delivery_performance, _DELIVERY_ATTRIBUTES),
    SALES_MART: Mart(sales_profitability, _SALES_ATTRIBUTES),
    FEATURE_MART: Mart(ml_delivery_risk_features, CATEGORICAL_INPUTS),
    EXECUTIVE_MART: Mart(executive_summary, ("market", "customer_key")),
}
