"""Training data profiling: class balance, missing values, quantiles and unseen categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc, lit, posexplode

from quaymart.functions.measures import share_of_total
from quaymart.ml.features import ENGINEERED_FEATURES, add_engineered_features
from quaymart.operators.joins import lookup
from quaymart.operators.ordering import position
from quaymart.operators.reshape import stack_columns
from quaymart.sources.schemas import require_columns
from quaymart.warehouse.marts import (
    CATEGORICAL_INPUTS,
    FEATURE_MART_COLUMNS,
    NUMERIC_INPUTS,
    TARGET,
)

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 95)


def target_distribution(mart: DataFrame) -> DataFrame:
    """Return the row count and percentage of the total for each label."""
    counts = mart.groupBy(TARGET).agg(count("*").alias("n"))
    return counts.withColumn("percentage", F.round(share_of_total("n", scale=100), 2))


def missing_values(mart: DataFrame) -> DataFrame:
    """Count nulls in each mart column and engineered feature, ranked by descending null count."""
    require_columns(mart, FEATURE_MART_COLUMNS)
    columns = [*FEATURE_MART_COLUMNS, *ENGINEERED_FEATURES]
    null_counts = add_engineered_features(mart).selectExpr(
        *(f"count(*) - count({name}) AS {name}" for name in columns)
    )
    return stack_columns(null_counts, columns, "column_name", "null_count").select(
        "column_name",
        col("column_name").isin(*ENGINEERED_FEATURES).alias("engineered"),
        "null_count",
        position(desc("null_count"), "column_name").alias("position"),
    )


def approximate_quantiles(
    mart: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of the numeric inputs in a single scan, with a rank error of at most 0.01%."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = mart.selectExpr(
        *(
            f"struct(count({c}) AS n, percentile_approx(double({c}), array({fractions_sql})) AS at) AS {c}"
            for c in NUMERIC_INPUTS
        )
    )
    return (
        stack_columns(sketches, NUMERIC_INPUTS, "feature", "sketch")
        .select("*", posexplode(lit(list(percentiles))).alias("index", "quantile_pct"))
        .selectExpr(
            "feature",
            "quantile_pct",
            "sketch.n AS value_count",
            "sketch.at[index] AS approx_value",
        )
    )


def get_known_categories(
    mart: DataFrame, features: Sequence[str] = CATEGORICAL_INPUTS
) -> DataFrame:
    """Return the distinct (`feature`, `category`) pairs in the training data, with a `known` flag for lookups."""
    categories = (
        stack_columns(mart, features, "feature", "category").dropna().distinct()
    )
    return categories.withColumn("known", lit(True))


def unseen_categories(new_items: DataFrame, mart: DataFrame) -> DataFrame:
    """Return categories in `new_items` absent from the training data, with their item count and lowest item ID."""
    item_categories = stack_columns(
        new_items, CATEGORICAL_INPUTS, "feature", "category", ["order_item_id"]
    )
    joined = lookup(
        item_categories.dropna(subset="category"),
        get_known_categories(mart),
        ["feature", "category"],
    )
    return (
        joined.filter("known IS NULL")
        .groupBy("feature", "category")
        .agg(
            countDistinct("order_item_id").alias("item_count"),
            F.min("order_item_id").alias("first_item_id"),
        )
    )
