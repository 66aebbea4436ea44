"""The silver layer: cleaned orders, customers and products.

Each model is a Spark SQL query with `{object}` placeholders for its inputs. The warehouse stores it
as a view, and the function of the same name applies it to DataFrames. The staging models cast every
column to its declared type, so bronze may store numbers as strings or floating point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quaymart.functions import dates
from quaymart.functions.numbers import cast_nearest
from quaymart.operators.concurrency import map_concurrently
from quaymart.operators.joins import lookup, lookup_sql
from quaymart.operators.sizing import ensure_size_stats
from quaymart.sources.schemas import ORDER_COLUMNS

# Name, email and street are deliberately excluded so that PII stays in bronze.
CUSTOMER_ATTRIBUTES = {
    "customer_segment": "trim(customer_segment)",
    "customer_city": "trim(customer_city)",
    "customer_country": "trim(customer_country)",
    "customer_state": "trim(customer_state)",
    "customer_zipcode": "customer_zipcode",
    "customer_latitude": "latitude",
    "customer_longitude": "longitude",
}

PRODUCT_ATTRIBUTES = {
    "product_category_id": "product_category_id",
    "product_name": "trim(product_name)",
    "product_price": "product_price",
    "product_status": "product_status",
    "category_id": "category_id",
    "category_name": "trim(category_name)",
    "department_id": "department_id",
    "department_name": "trim(department_name)",
    "product_description": "product_description",
    "product_image": "product_image",
}


def with_casts(query: str, raw_df: DataFrame) -> str:
    """Rewrite a staging query to first cast any bronze columns whose types differ from the declared schema."""
    columns_to_cast = {
        name: ORDER_COLUMNS[name]
        for name, dtype in raw_df.dtypes
        if dtype != ORDER_COLUMNS.get(name, dtype)
    }
    if not columns_to_cast:
        return query
    casts = ", ".join(
        f"{cast_nearest(name, dtype)} AS {name}"
        for name, dtype in columns_to_cast.items()
    )
    return query.replace(
        "{orders_raw}",
        f"(SELECT * EXCEPT ({', '.join(columns_to_cast)}), {casts} FROM {{orders_raw}})",
    )


def _first_record_per_key_sql(key: str, attributes: Mapping[str, str]) -> str:
    """Return SQL that selects the record with the lowest `order_item_id` for each key.

    Using an aggregate lets Spark reduce hot keys within each task before the shuffle.
    """
    columns = ", ".join(
        f"min_by({sql}, order_item_id) AS {name}" for name, sql in attributes.items()
    )
    return f"SELECT {key}, {columns} FROM {{orders_raw}} WHERE {key} IS NOT NULL GROUP BY {key}"


STG_CUSTOMERS = _first_record_per_key_sql("customer_id", CUSTOMER_ATTRIBUTES)

STG_PRODUCTS = _first_record_per_key_sql("product_card_id", PRODUCT_ATTRIBUTES)

STG_ORDERS = f"""
    SELECT order_id, order_item_id, order_customer_id, product_card_id, order_item_cardprod_id,
           order_date, shipping_date,
           {dates.year_month(dates.utc_day("order_date"))} AS order_year_month,
           trim(type) AS transaction_type,
           trim(market) AS market,
           trim(order_region) AS order_region,
           trim(order_country) AS order_country,
           trim(order_city) AS order_city,
           trim(order_state) AS order_state,
           order_zipcode,
           trim(shipping_mode) AS shipping_mode,
           trim(delivery_status) AS delivery_status,
           trim(order_status) AS order_status,
           late_delivery_risk, days_for_shipping_real, days_for_shipment_scheduled,
           try_subtract(days_for_shipping_real, days_for_shipment_scheduled) AS delivery_delay_days,
           sales_per_customer, sales, order_item_total, benefit_per_order, order_profit_per_order,
           order_item_discount, order_item_discount_rate, order_item_product_price,
           order_item_profit_ratio, order_item_quantity
    FROM (SELECT *,
                 {dates.parse_time("order_date_dateorders")} AS order_date,
                 {dates.parse_time("shipping_date_dateorders")} AS shipping_date
          FROM {{orders_raw}})"""

_CUSTOMER_JOIN_SQL = lookup_sql(
    facts="{stg_orders}",
    dimension="{stg_customers}",
    fact_key="order_customer_id",
    dimension_key="customer_id",
    attributes=["customer_id", *CUSTOMER_ATTRIBUTES],
    spread_by="order_item_id",
)

# The product table doesn't grow with order volume, and Spark broadcasts it once its size is known.
INT_ORDER_ENRICHED = f"""
    SELECT items.*, products.* EXCEPT (product_card_id)
    FROM ({_CUSTOMER_JOIN_SQL}) items
    LEFT JOIN {{stg_products}} products ON items.product_card_id = products.product_card_id"""

INT_DELIVERY_METRICS = f"""
    SELECT * EXCEPT (ordered_on),
           delivery_delay_days AS shipping_variance,
           int(late_delivery_risk <=> 1) AS is_late_delivery,
           int(delivery_status <=> 'Shipping on time') AS is_on_time_delivery,
           int(delivery_status <=> 'Advance shipping') AS is_advance_shipping,
           int(delivery_status <=> 'Shipping canceled') AS is_shipping_canceled,
           try_divide(order_profit_per_order, sales_per_customer) AS gross_profit_margin,
           sales_per_customer - order_profit_per_order AS total_cost,
           bigint(year(ordered_on)) AS order_year,
           bigint(month(ordered_on)) AS order_month,
           bigint(day(ordered_on)) AS order_day,
           {dates.day_of_week("ordered_on")} AS order_day_of_week,
           trunc(ordered_on, 'month') AS order_month_date
    FROM (SELECT *, {dates.utc_day("order_date")} AS ordered_on FROM {{int_order_enriched}})"""


def stg_orders(raw_df: DataFrame) -> DataFrame:
    """Return every bronze row with parsed dates, trimmed strings, order month and delivery delay in days."""
    return raw_df.sparkSession.sql(with_casts(STG_ORDERS, raw_df), orders_raw=raw_df)


def stg_customers(raw_df: DataFrame) -> DataFrame:
    """Deduplicate customers, keeping the attributes from each customer's lowest `order_item_id`."""
    return raw_df.sparkSession.sql(with_casts(STG_CUSTOMERS, raw_df), orders_raw=raw_df)


def stg_products(raw_df: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the attributes from each product's lowest `order_item_id`."""
    return raw_df.sparkSession.sql(with_casts(STG_PRODUCTS, raw_df), orders_raw=raw_df)


def int_order_enriched(raw_df: DataFrame) -> DataFrame:
    """Enrich every staged item with deduplicated customer and product attributes.

    The stored view must work at any data size. Here the sizes are known, so small tables are broadcast.
    """
    customers = stg_customers(raw_df).selectExpr(
        "customer_id AS order_customer_id", "*"
    )
    customers, products = map_concurrently(
        raw_df.sparkSession, ensure_size_stats, [customers, stg_products(raw_df)]
    )
    return lookup(
        lookup(stg_orders(raw_df), customers, "order_customer_id"),
        products,
        "product_card_id",
    )


def int_delivery_metrics(items: DataFrame) -> DataFrame:
    """Add delivery flags, margin, cost and calendar fields to staged or enriched items."""
    return items.sparkSession.sql(INT_DELIVERY_METRICS, int_order_enriched=items)
