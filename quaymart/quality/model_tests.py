"""Declarative data tests for the silver and gold models."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from quaymart.operators.concurrency import map_concurrently
from quaymart.operators.reshape import union_all
from quaymart.quality.load_rules import ACCEPTED_VALUES
from quaymart.sources.catalog import MissingObjectError
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import FEATURE_MART, TARGET
from quaymart.warehouse.models import FACT_TABLE
from quaymart.warehouse.star import DIMENSION_KEYS, FOREIGN_KEYS

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "model string, column_name string, test string, failures bigint, status string"
)


class ColumnTests(NamedTuple):
    """The tests declared for one column. A not-null test is always included."""

    model: str
    column: str
    unique: bool = False
    accepted: tuple = ()
    dimension: str | None = None

    @property
    def kinds(self) -> list[str]:
        optional = {
            "unique": self.unique,
            "accepted_values": self.accepted,
            "relationships": self.dimension,
        }
        return ["not_null", *filter(optional.get, optional)]


def _accepted_values_test(model: str, column: str) -> ColumnTests:
    return ColumnTests(model, column, accepted=ACCEPTED_VALUES[column])


DECLARED_TESTS = (
    *(
        ColumnTests(model, "order_item_id", unique=True)
        for model in (
            "stg_orders",
            "int_order_enriched",
            "int_delivery_metrics",
            FACT_TABLE,
            FEATURE_MART,
        )
    ),
    ColumnTests("stg_orders", "order_id"),
    _accepted_values_test("stg_orders", "late_delivery_risk"),
    _accepted_values_test("stg_orders", "market"),
    _accepted_values_test("stg_orders", "shipping_mode"),
    _accepted_values_test("stg_orders", "delivery_status"),
    ColumnTests("stg_customers", "customer_id", unique=True),
    _accepted_values_test("stg_customers", "customer_segment"),
    ColumnTests("stg_products", "product_card_id", unique=True),
    *(
        ColumnTests(dimension, key, unique=True)
        for dimension, key in DIMENSION_KEYS.items()
    ),
    ColumnTests(FACT_TABLE, "order_id"),
    _accepted_values_test(FACT_TABLE, "late_delivery_risk"),
    *(
        ColumnTests(FACT_TABLE, key, dimension=dimension)
        for key, dimension in FOREIGN_KEYS.items()
    ),
    ColumnTests(FEATURE_MART, TARGET, accepted=(0, 1)),
)


def run_model_tests(
    spark: SparkSession,
    read_model: Callable[[str], DataFrame],
    column_tests: Sequence[ColumnTests] = DECLARED_TESTS,
) -> DataFrame:
    """Run the tests and return one row per test with its failure count. `read_model` loads a model by name.

    Each model is scanned once. All four test types are computed from the value counts of the tested
    columns, so a hot key is aggregated to a single row when matched against its dimension. If a model
    is missing or lacks a column, all of its tests get the status 'ERROR'.
    """
    by_model = defaultdict(list)
    for tests in column_tests:
        by_model[tests.model].append(tests)

    def run_tests(model: str) -> list[tuple]:
        try:
            counts = {
                row["column_no"]: row
                for row in _count_failures(read_model, by_model[model]).collect()
            }
        except (MissingObjectError, AnalysisException) as error:
            log.error("%s can't be tested: %s", model, error)
            return [
                (model, tests.column, kind, None, "ERROR")
                for tests in by_model[model]
                for kind in tests.kinds
            ]
        results = []
        for index, tests in enumerate(by_model[model]):
            for kind in tests.kinds:
                failures = counts[index][kind] if index in counts else 0
                results.append(
                    (
                        model,
                        tests.column,
                        kind,
                        failures,
                        "FAIL" if failures else "PASS",
                    )
                )
        return results

    return create_local_dataframe(
        spark,
        chain.from_iterable(map_concurrently(spark, run_tests, by_model)),
        RESULT_SCHEMA,
    )


def _count_failures(
    read_model: Callable[[str], DataFrame], column_tests: Sequence[ColumnTests]
) -> DataFrame:
    value_exprs = []
    dim_key_dfs = []
    is_invalid_value = lit(False)
    for index, tests in enumerate(column_tests):
        value_expr = (
            tests.column
            if len(tests.kinds) > 1
            else f"nvl2({tests.column}, 'any', NULL)"
        )
        value_exprs.append(f"string({value_expr})")
        if tests.accepted:
            is_invalid_value |= (col("column_no") == index) & ~col("value").isin(
                *map(str, tests.accepted)
            )
        if tests.dimension:
            key = f"string({DIMENSION_KEYS[tests.dimension]}) AS value"
            dim_key_dfs.append(
                read_model(tests.dimension).selectExpr(
                    f"{index} AS column_no", key, "false AS is_row"
                )
            )

    unpivoted_df = read_model(column_tests[0].model).selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (column_no, value)",
        "true AS is_row",
    )
    value_counts_df = (
        union_all([unpivoted_df, *dim_key_dfs])
        .groupBy("column_no", "value")
        .agg(expr("count_if(is_row) AS n"), expr("bool_and(is_row) AS orphan"))
    )
    return value_counts_df.groupBy("column_no").agg(
        expr("sum(if(value IS NULL, n, 0))").alias("not_null"),
        expr("count_if(value IS NOT NULL AND n > 1)").alias("unique"),
        count_if(is_invalid_value).alias("accepted_values"),
        expr("sum(if(value IS NOT NULL AND orphan, n, 0))").alias("relationships"),
    )
