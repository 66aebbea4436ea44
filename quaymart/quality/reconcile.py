"""Read-only reconciliation checks across the warehouse layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from quaymart.operators.concurrency import run_concurrently
from quaymart.operators.reshape import union_all
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse import marts
from quaymart.warehouse.models import FACT_TABLE
from quaymart.warehouse.star import DIMENSION_KEYS, FOREIGN_KEYS

_ITEM_GRAIN_MODELS = ("stg_orders", "int_delivery_metrics", marts.FEATURE_MART)

_MART_ITEM_COUNTS = {
    marts.DELIVERY_MART: "order_item_count",
    marts.SALES_MART: "order_item_count",
    marts.EXECUTIVE_MART: "total_order_items",
}

# SQL and decimal places for each KPI, defined independently of the mart code so that bugs there are caught.
_KPIS_FROM_FACT = {
    "total_orders": ("count(DISTINCT order_id)", 0),
    "total_order_items": ("count(*)", 0),
    "total_customers": ("count(DISTINCT customer_key)", 0),
    "total_products": ("count(DISTINCT product_key)", 0),
    "total_sales": ("sum(sales_amount)", 4),
    "total_profit": ("sum(profit_amount)", 4),
    "late_delivery_rate": ("avg(is_late_delivery)", 6),
}
KPI_TOLERANCE = 1e-9


def reconciliation_status(is_match: Column) -> Column:
    return when(is_match, "PASS").otherwise("CHECK").alias("status")


def reconcile_layers(read_model: Callable[[str], DataFrame]) -> DataFrame:
    """Check grain consistency, dimension key uniqueness, orphan keys and mart totals against the fact table."""
    fact_df = read_model(FACT_TABLE)
    fact_count = str(fact_df.count())

    def build_check(
        group: str, subject: str, df: DataFrame, expected: str, observed: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{group}' AS check_group",
            f"'{subject}' AS subject",
            f"bigint({expected}) AS expected",
            f"coalesce({observed}, 0) AS observed",
        )

    checks = [
        build_check("grain", name, read_model(name), fact_count, "count(*)")
        for name in _ITEM_GRAIN_MODELS
    ]
    for name, key in DIMENSION_KEYS.items():
        dim_df = read_model(name)
        checks.append(
            build_check(
                "dimension_key", name, dim_df, "count(*)", f"count(DISTINCT {key})"
            )
        )
        if key in FOREIGN_KEYS:
            unmatched_df = fact_df.groupBy(key).count().join(dim_df, key, "left_anti")
            checks.append(build_check("orphans", key, unmatched_df, "0", "sum(count)"))
    for name, count_column in _MART_ITEM_COUNTS.items():
        checks.append(
            build_check(
                "mart_items", name, read_model(name), fact_count, f"sum({count_column})"
            )
        )
    return union_all(checks).select(
        "*", reconciliation_status(expr("observed = expected"))
    )


def reconcile_kpis(fact_df: DataFrame, kpi_mart_df: DataFrame) -> DataFrame:
    """Compare the stored KPIs with values recomputed from the fact table."""
    expected_df = fact_df.selectExpr(
        *(f"double({sql})" for sql, _ in _KPIS_FROM_FACT.values())
    )
    actual_df = kpi_mart_df.selectExpr(
        *(f"double(max({metric}))" for metric in _KPIS_FROM_FACT)
    )
    kpis = zip(
        _KPIS_FROM_FACT,
        *run_concurrently(fact_df.sparkSession, expected_df.first, actual_df.first),
        strict=True,
    )
    kpis_df = create_local_dataframe(
        fact_df.sparkSession, kpis, "metric string, fact double, mart double"
    )

    def round_kpi(source: str) -> Column:
        cases = (
            f"WHEN '{m}' THEN round({source}, {scale})"
            for m, (_, scale) in _KPIS_FROM_FACT.items()
        )
        return expr(f"CASE metric {' '.join(cases)} END").alias(f"{source}_value")

    match_sql = f"fact <=> mart OR abs(fact - mart) <= {KPI_TOLERANCE} * greatest(abs(fact), abs(mart))"
    return kpis_df.select(
        "metric",
        round_kpi("fact"),
        round_kpi("mart"),
        reconciliation_status(expr(match_sql)),
    )
