"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Bronze table schema: one denormalised row per order item.
ORDER_COLUMNS = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "order_customer_id": "bigint",
    "product_card_id": "bigint",
    "order_item_cardprod_id": "bigint",
    "order_date_dateorders": "string",
    "shipping_date_dateorders": "string",
    "type": "string",
    "market": "string",
    "order_region": "string",
    "order_country": "string",
    "order_city": "string",
    "order_state": "string",
    "order_zipcode": "double",
    "shipping_mode": "string",
    "delivery_status": "string",
    "order_status": "string",
    "late_delivery_risk": "int",
    "days_for_shipping_real": "int",
    "days_for_shipment_scheduled": "int",
    "order_item_quantity": "int",
    "sales_per_customer": "double",
    "sales": "double",
    "order_item_total": "double",
    "benefit_per_order": "double",
    "order_profit_per_order": "double",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_item_product_price": "double",
    "order_item_profit_ratio": "double",
    "customer_id": "bigint",
    "customer_segment": "string",
    "customer_city": "string",
    "customer_country": "string",
    "customer_state": "string",
    "customer_zipcode": "double",
    "latitude": "double",
    "longitude": "double",
    "customer_fname": "string",
    "customer_lname": "string",
    "customer_email": "string",
    "customer_street": "string",
    "product_category_id": "bigint",
    "category_id": "bigint",
    "department_id": "bigint",
    "product_name": "string",
    "category_name": "string",
    "department_name": "string",
    "product_image": "string",
    "product_price": "double",
    "product_description": "double",
    "product_status": "int",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# `other_than` and `gain` are optional; only models trained by this library populate them.
MODEL_SCHEMA = """
    model_id bigint, model_family string, intercept double, threshold double,
    terms array<struct<term string, feature string, category string, fill_value double,
                       divisor double, weight double, other_than array<string>>>,
    nodes array<struct<tree_no int, node_no int, term string, split_at double, below_no int,
                       other_no int, leaf_value double, cover double, gain double>>"""

TABLE_SCHEMAS = {
    "orders_raw": to_ddl(ORDER_COLUMNS),
    "order_updates": f"update_id bigint, changed_at timestamp, {to_ddl(ORDER_COLUMNS)}",
    "extract_lines": "extract_id bigint, line_no bigint, raw_line binary",
    "new_orders": """
        order_item_id bigint, order_id bigint, market string, order_region string,
        order_country string, customer_segment string, department_name string,
        category_name string, product_name string, shipping_mode string, order_status string,
        quantity int, sales_amount double, discount_amount double, discount_rate double,
        product_unit_price double, profit_ratio double, days_for_shipment_scheduled int,
        order_month int, order_day int, order_day_of_week int""",
    "risk_scores": """
        order_item_id bigint, candidate_id string, dataset string, actual_late int, score double""",
    "saved_models": MODEL_SCHEMA,
    "order_scenarios": """
        scenario_id bigint, scenario_description string, shipping_mode string, order_status string,
        overrides array<struct<feature string, quantile double>>""",
    "dashboard_filters": """
        filter_id bigint, date_from date, date_to date, market string, shipping_mode string,
        customer_segment string""",
    "chat_replies": "reply_id bigint, replied_at timestamp, reply_text string",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"Missing columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)
