"""What-if scenarios: a baseline order item with selected model inputs overridden."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, rint, when

from quaymart.ml.features import add_engineered_features
from quaymart.ml.model import Model
from quaymart.ml.scoring import score
from quaymart.operators.concurrency import run_concurrently
from quaymart.operators.joins import lookup
from quaymart.operators.quantiles import column_medians, quantiles_at
from quaymart.operators.reshape import stack_columns
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

WHOLE_NUMBER_INPUTS = (
    "quantity",
    "days_for_shipment_scheduled",
    "order_month",
    "order_day",
    "order_day_of_week",
)

# Categorical inputs that a scenario can override.
_SCENARIO_CATEGORICAL_INPUTS = ("shipping_mode", "order_status")


def typical_order(mart: DataFrame) -> DataFrame:
    """Return one row with the mode of each categorical input and the exact median of each numeric input."""
    categories = stack_columns(mart, CATEGORICAL_INPUTS, "feature", "category").dropna()
    counts = categories.groupBy("feature", "category").count()
    modes_df = counts.groupBy("feature").agg(
        expr("min_by(category, struct(-count, category))")
    )
    modes, medians = run_concurrently(
        mart.sparkSession,
        modes_df.collect,
        lambda: column_medians(mart, NUMERIC_INPUTS),
    )
    baseline = dict(modes) | {
        n: round(m) if n in WHOLE_NUMBER_INPUTS else m for n, m in medians.items()
    }
    schema = mart.select(*MODEL_INPUTS).schema.toNullable()
    return create_local_dataframe(
        mart.sparkSession, [[baseline.get(name) for name in MODEL_INPUTS]], schema
    )


def build_scenario_orders(scenarios: DataFrame, mart: DataFrame) -> DataFrame:
    """Build each scenario's model inputs, with a `known` flag for whether its categories were seen in training.

    An override sets a numeric input to an exact quantile of its training values.
    """
    baseline_df, overrides_df = run_concurrently(
        mart.sparkSession,
        lambda: typical_order(mart),
        lambda: _resolve_overrides(scenarios, mart),
    )
    baseline = baseline_df.first()
    dtypes = dict(baseline_df.dtypes)

    def resolve_input(name: str) -> Column:
        override = col(name) if name in overrides_df.columns else lit(None)
        if name in WHOLE_NUMBER_INPUTS:
            override = rint(override)
        if name == "quantity":
            override = when(override < 1, 1).otherwise(override)
        return coalesce(override, lit(baseline[name])).cast(dtypes[name]).alias(name)

    for name in _SCENARIO_CATEGORICAL_INPUTS:
        seen_categories = (
            mart.select(name).distinct().withColumn(f"{name}_seen", lit(True))
        )
        overrides_df = lookup(
            overrides_df, seen_categories, name, spread_by="scenario_id"
        )
    is_known = expr(
        " AND ".join(
            f"({name} IS NULL OR {name}_seen IS NOT NULL)"
            for name in _SCENARIO_CATEGORICAL_INPUTS
        )
    )
    return overrides_df.select(
        "scenario_id", is_known.alias("known"), *map(resolve_input, MODEL_INPUTS)
    )


def _resolve_overrides(scenarios: DataFrame, mart: DataFrame) -> DataFrame:
    overrides = scenarios.selectExpr(
        "scenario_id", *_SCENARIO_CATEGORICAL_INPUTS, "inline_outer(overrides)"
    )
    values = stack_columns(mart, NUMERIC_INPUTS, "feature", "value", as_type="double")
    quantiles = quantiles_at(values, ["feature"], overrides)
    resolved = lookup(
        overrides, quantiles, ["feature", "quantile"], spread_by="scenario_id"
    )
    return resolved.groupBy("scenario_id", *_SCENARIO_CATEGORICAL_INPUTS).agg(
        *(
            expr(f"max(if(feature = '{name}', value, NULL)) AS {name}")
            for name in NUMERIC_INPUTS
        )
    )


def score_scenarios(
    scenarios: DataFrame, mart: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return one scored row per scenario and model. Categories unseen in training yield a null score."""
    report_columns = [*_SCENARIO_CATEGORICAL_INPUTS, "quantity", "sales_amount"]
    orders = add_engineered_features(build_scenario_orders(scenarios, mart))
    return score(orders, models, ["scenario_id", "known", *report_columns]).selectExpr(
        "scenario_id",
        "model_id",
        *report_columns,
        "if(known, 'SCORED', 'UNKNOWN_CATEGORY') AS status",
        "if(known, probability, NULL) AS probability",
        "if(known, predicted_late, NULL) AS predicted_late",
    )
