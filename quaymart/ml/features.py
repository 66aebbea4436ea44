"""Definitions of the 21 engineered features and the feature sets used for training.

All features are computed row by row, so training and scoring share this code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from quaymart.sources.schemas import require_columns
from quaymart.warehouse.marts import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

# Placeholder category for missing values.
UNKNOWN = "Unknown"


def _concat_sql(*columns: str) -> str:
    return " || '__' || ".join(f"coalesce(string({name}), 'nan')" for name in columns)


_INTERACTIONS = {
    "market_shipping_mode": _concat_sql("market", "shipping_mode"),
    "region_shipping_mode": _concat_sql("order_region", "shipping_mode"),
    "country_shipping_mode": _concat_sql("order_country", "shipping_mode"),
    "category_shipping_mode": _concat_sql("category_name", "shipping_mode"),
    "product_shipping_mode": _concat_sql("product_name", "shipping_mode"),
    "segment_shipping_mode": _concat_sql("customer_segment", "shipping_mode"),
    "scheduled_shipping_mode": _concat_sql(
        "days_for_shipment_scheduled", "shipping_mode"
    ),
    "market_scheduled_days": _concat_sql("market", "days_for_shipment_scheduled"),
    "status_shipping_mode": _concat_sql("order_status", "shipping_mode"),
}

_CYCLICAL_FEATURES = {
    f"{name}_{trig_func}": f"{trig_func}(2 * pi() * {name} / {period})"
    for name, period in (
        ("order_month", 12),
        ("order_day", 31),
        ("order_day_of_week", 7),
    )
    for trig_func in ("sin", "cos")
}

_AMOUNT_FEATURES = {
    **{
        f"log_{name}": f"log1p(if({name} < 0, 0, {name}))"
        for name in ("sales_amount", "discount_amount", "product_unit_price")
    },
    "sales_per_item": "try_divide(sales_amount, quantity)",
    "discount_per_item": "try_divide(discount_amount, quantity)",
}

_SCHEDULE_FEATURES = {"scheduled_days_cat": _concat_sql("days_for_shipment_scheduled")}

ENGINEERED_FEATURES = (
    _INTERACTIONS | _CYCLICAL_FEATURES | _AMOUNT_FEATURES | _SCHEDULE_FEATURES
)


class FeatureSet(NamedTuple):
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


FULL = FeatureSet(
    (*CATEGORICAL_INPUTS, *_INTERACTIONS, *_SCHEDULE_FEATURES),
    (*NUMERIC_INPUTS, *_CYCLICAL_FEATURES, *_AMOUNT_FEATURES),
)

_LIGHT_CATEGORICAL = (
    *CATEGORICAL_INPUTS,
    "market_shipping_mode",
    "region_shipping_mode",
    "category_shipping_mode",
    "scheduled_shipping_mode",
    "market_scheduled_days",
    "scheduled_days_cat",
)

FEATURE_SETS = {
    "base": FeatureSet(CATEGORICAL_INPUTS, NUMERIC_INPUTS),
    "base_plus_time": FeatureSet(
        CATEGORICAL_INPUTS, (*NUMERIC_INPUTS, *_CYCLICAL_FEATURES)
    ),
    "interaction_only": FeatureSet(_LIGHT_CATEGORICAL, NUMERIC_INPUTS),
    "light_interaction": FeatureSet(_LIGHT_CATEGORICAL, FULL.numeric),
    "full": FULL,
}


def add_engineered_features(items: DataFrame) -> DataFrame:
    """Add the engineered feature columns. Raises an error listing any missing model input columns."""
    require_columns(items, MODEL_INPUTS)
    return items.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in ENGINEERED_FEATURES.items())
    )


def category_sql(feature: str) -> str:
    """Return SQL that casts a feature to the category string used by models, mapping null to `UNKNOWN`."""
    return f"coalesce(string({feature}), '{UNKNOWN}')"
