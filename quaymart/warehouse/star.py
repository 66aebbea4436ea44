"""Star schema with an order-item fact table and five dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, grouping

from quaymart.functions import dates
from quaymart.functions.text import blank_to_null
from quaymart.operators.joins import lookup
from quaymart.operators.ordering import with_row_number
from quaymart.operators.sizing import materialize, ensure_parallelism
from quaymart.warehouse import silver

LOCATION_ATTRIBUTES = (
    "market",
    "order_region",
    "order_country",
    "order_city",
    "order_state",
    "order_zipcode",
)
SHIPPING_ATTRIBUTES = ("shipping_mode", "delivery_status", "order_status")

DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_location": "location_key",
    "dim_shipping": "shipping_key",
    "dim_date": "date_key",
}

DIMENSION_ATTRIBUTES = {
    "dim_customer": tuple(silver.CUSTOMER_ATTRIBUTES),
    "dim_product": tuple(silver.PRODUCT_ATTRIBUTES),
    "dim_location": LOCATION_ATTRIBUTES,
    "dim_shipping": SHIPPING_ATTRIBUTES,
}

FOREIGN_KEYS = {
    "order_date_key": "dim_date",
    "shipping_date_key": "dim_date",
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "location_key": "dim_location",
    "shipping_key": "dim_shipping",
}

# Maps staging column names to fact table column names.
_FACT_COLUMN_RENAMES = {
    "product_card_id": "product_key",
    "sales_per_customer": "sales_amount",
    "order_profit_per_order": "profit_amount",
    "order_item_discount": "discount_amount",
    "order_item_discount_rate": "discount_rate",
    "order_item_product_price": "product_unit_price",
    "order_item_profit_ratio": "profit_ratio",
    "order_item_quantity": "quantity",
}

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    *FOREIGN_KEYS,
    "transaction_type",
    "order_year_month",
    "sales_amount",
    "sales",
    "order_item_total",
    "profit_amount",
    "benefit_per_order",
    "total_cost",
    "discount_amount",
    "discount_rate",
    "product_unit_price",
    "profit_ratio",
    "quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "delivery_delay_days",
    "shipping_variance",
    "late_delivery_risk",
    "is_late_delivery",
    "is_on_time_delivery",
    "is_advance_shipping",
    "is_shipping_canceled",
    "gross_profit_margin",
    "order_year",
    "order_month",
    "order_day",
    "order_day_of_week",
    "order_month_date",
)


def build_small_dimensions(orders: DataFrame) -> dict[str, DataFrame]:
    """Build `dim_date`, `dim_location` and `dim_shipping` in a single scan of the staged items."""
    date_columns = ("order_date", "shipping_date")
    truncated_dates = {
        name: expr(f"timestamp_seconds(86400L * unix_date({dates.utc_day(name)}))")
        for name in date_columns
    }
    grouping_sets = [
        LOCATION_ATTRIBUTES,
        SHIPPING_ATTRIBUTES,
        *([name] for name in date_columns),
    ]
    grouping_flags = grouping("market").alias("no_location"), grouping(
        "shipping_mode"
    ).alias("no_shipping")
    members = materialize(
        orders.withColumns(truncated_dates)
        .groupingSets(
            grouping_sets, *LOCATION_ATTRIBUTES, *SHIPPING_ATTRIBUTES, *date_columns
        )
        .agg(*grouping_flags)
    )
    return {
        "dim_date": dim_date(members),
        "dim_location": dim_location(members.filter("no_location = 0")),
        "dim_shipping": dim_shipping(members.filter("no_shipping = 0")),
    }


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order and shipping dates of the staged items."""
    date_array_expr = (
        f"array({dates.utc_day('order_date')}, {dates.utc_day('shipping_date')})"
    )
    distinct_dates = (
        orders.selectExpr(f"explode({date_array_expr}) AS date_day").dropna().distinct()
    )
    return distinct_dates.selectExpr(
        f"{dates.date_key('date_day')} AS date_key",
        "date_day",
        *(
            f"bigint({part}(date_day)) AS {part}"
            for part in ("year", "month", "day", "quarter")
        ),
        f"{dates.day_of_week('date_day')} AS day_of_week",
        f"{dates.year_month('date_day')} AS year_month",
        "date_format(date_day, 'MMMM') AS month_name",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.selectExpr("customer_id AS customer_key", "*")


def dim_product(products: DataFrame) -> DataFrame:
    return products.selectExpr("product_card_id AS product_key", "*")


def dim_location(orders: DataFrame) -> DataFrame:
    return _build_dimension(orders, LOCATION_ATTRIBUTES, "location_key")


def dim_shipping(orders: DataFrame) -> DataFrame:
    return _build_dimension(orders, SHIPPING_ATTRIBUTES, "shipping_key")


def _blanks_to_null(orders: DataFrame) -> DataFrame:
    """Convert blank attributes to null so an item cannot match both a blank and a null dimension row."""
    string_columns = [
        name
        for name in LOCATION_ATTRIBUTES + SHIPPING_ATTRIBUTES
        if name != "order_zipcode"
    ]
    return orders.withColumns({name: blank_to_null(name) for name in string_columns})


def _build_dimension(
    orders: DataFrame, attributes: Sequence[str], surrogate_key: str
) -> DataFrame:
    members = _blanks_to_null(orders).select(*attributes).distinct()
    return with_row_number(
        members, [asc_nulls_last(name) for name in attributes], surrogate_key
    )


def compute_item_measures(orders: DataFrame) -> DataFrame:
    """Compute the fact columns that can be derived from a staged row without a dimension lookup."""
    metrics = _blanks_to_null(silver.int_delivery_metrics(orders)).withColumnsRenamed(
        _FACT_COLUMN_RENAMES
    )
    return metrics.selectExpr(
        "*",
        f"{dates.date_key(dates.utc_day('order_date'))} AS order_date_key",
        f"{dates.date_key(dates.utc_day('shipping_date'))} AS shipping_date_key",
    )


def _join_customers(
    items: DataFrame, customers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    customer_lookup = customers.selectExpr(
        "customer_key AS order_customer_id", *columns
    )
    return lookup(items, customer_lookup, "order_customer_id")


def fct_order_items(
    orders: DataFrame, customers: DataFrame, locations: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Build one fact row per staged item. Date and product keys are derived; the other three are looked up."""
    items = lookup(
        lookup(
            compute_item_measures(ensure_parallelism(orders)),
            locations,
            LOCATION_ATTRIBUTES,
        ),
        shipping,
        SHIPPING_ATTRIBUTES,
    )
    return _join_customers(items, customers, ["customer_key"]).select(*FACT_COLUMNS)


def items_from_star(
    read_gold_table: Callable[[str], DataFrame], attributes: Sequence[str]
) -> DataFrame:
    """Join the requested dimension attributes to the stored fact table; `read_gold_table` loads a table by name.

    The customer dimension is joined last because it is the only lookup that needs a shuffle as order volume grows.
    """
    items = read_gold_table("fct_order_items")
    for dimension, available_attributes in reversed(DIMENSION_ATTRIBUTES.items()):
        if selected_attributes := [
            name for name in available_attributes if name in attributes
        ]:
            join_key = DIMENSION_KEYS[dimension]
            items = lookup(
                items,
                read_gold_table(dimension).select(join_key, *selected_attributes),
                join_key,
            )
    return items


def dimensions_from_bronze(
    bronze_df: DataFrame, attributes: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the customer and product dimensions as needed, keeping only their keys and the requested attributes."""
    dimensions = {}
    if selected_attributes := [
        name
        for name in ("customer_key", *silver.CUSTOMER_ATTRIBUTES)
        if name in attributes
    ]:
        columns = dict.fromkeys(["customer_key", *selected_attributes])
        dimensions["dim_customer"] = dim_customer(
            silver.stg_customers(bronze_df)
        ).select(*columns)
    if selected_attributes := [
        name for name in silver.PRODUCT_ATTRIBUTES if name in attributes
    ]:
        dimensions["dim_product"] = dim_product(silver.stg_products(bronze_df)).select(
            "product_key", *selected_attributes
        )
    return dimensions


def items_from_bronze(
    bronze_df: DataFrame,
    attributes: Sequence[str],
    dimensions: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the same measures and attributes as `items_from_star` without building the star schema.

    Location and shipping attributes are already on each item, so only customers and products are
    joined, and only when requested. To get `customer_key`, include it in `attributes`. Pass prebuilt
    `dimensions` to reuse them across queries.
    """
    items = compute_item_measures(silver.stg_orders(bronze_df))
    dimensions = dimensions or dimensions_from_bronze(bronze_df, attributes)
    if selected_attributes := [
        name for name in silver.PRODUCT_ATTRIBUTES if name in attributes
    ]:
        items = lookup(
            items,
            dimensions["dim_product"].select("product_key", *selected_attributes),
            "product_key",
        )
    if selected_attributes := [
        name
        for name in ("customer_key", *silver.CUSTOMER_ATTRIBUTES)
        if name in attributes
    ]:
        items = _join_customers(items, dimensions["dim_customer"], selected_attributes)
    return items
