"""Full refresh of the silver and gold layers from the bronze table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from quaymart.operators.concurrency import map_concurrently, run_concurrently
from quaymart.operators.reshape import union_all
from quaymart.quality.model_tests import DECLARED_TESTS, run_model_tests
from quaymart.sources.catalog import GOLD, ORDERS_RAW, SILVER, Warehouse
from quaymart.sources.csv_files import write_csv
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse import star
from quaymart.warehouse.marts import MARTS
from quaymart.warehouse.models import (
    FACT_TABLE,
    GOLD_TABLES,
    LAYER_BY_MODEL,
    MODELS,
    SILVER_VIEWS,
    read_model,
)
from quaymart.warehouse.silver import with_casts

log = logging.getLogger(__name__)

_STAGING_VIEWS = [view for view in SILVER_VIEWS if view.startswith("stg_")]
_ENRICHED_VIEWS = [view for view in SILVER_VIEWS if view not in _STAGING_VIEWS]


class FailedTestsError(RuntimeError):
    """Raised when model tests fail in a build with `stop_on_failure` enabled."""


def build_silver(
    warehouse: Warehouse, views: Sequence[str] = tuple(SILVER_VIEWS)
) -> None:
    bronze = read_model(warehouse, ORDERS_RAW)
    for view in views:
        sql = with_casts(SILVER_VIEWS[view], bronze)
        dependencies = {
            name: layer
            for name, layer in LAYER_BY_MODEL.items()
            if f"{{{name}}}" in sql
        }
        warehouse.replace_view(SILVER, view, sql, dependencies)


def build_dimensions(warehouse: Warehouse) -> None:
    def write_dimensions(dimensions: dict[str, DataFrame]) -> None:
        map_concurrently(
            warehouse.spark,
            lambda name: warehouse.replace_table(GOLD, name, dimensions[name]),
            dimensions,
        )

    read = partial(read_model, warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: write_dimensions(star.build_small_dimensions(read("stg_orders"))),
        lambda: write_dimensions(
            {"dim_customer": star.dim_customer(read("stg_customers"))}
        ),
        lambda: write_dimensions(
            {"dim_product": star.dim_product(read("stg_products"))}
        ),
    )


def build_fact(warehouse: Warehouse) -> None:
    inputs = ("stg_orders", "dim_customer", "dim_location", "dim_shipping")
    fact = star.fct_order_items(*(read_model(warehouse, name) for name in inputs))
    warehouse.replace_table(GOLD, FACT_TABLE, fact)


def build_marts(warehouse: Warehouse, marts: Collection[str] = tuple(MARTS)) -> None:
    def build_mart(name: str) -> None:
        warehouse.replace_table(
            GOLD, name, MARTS[name].from_star(partial(read_model, warehouse))
        )

    map_concurrently(warehouse.spark, build_mart, marts)


def _build_gold(warehouse: Warehouse, marts: Collection[str] = tuple(MARTS)) -> None:
    build_dimensions(warehouse)
    build_fact(warehouse)
    build_marts(warehouse, marts)


def build_models(warehouse: Warehouse, marts: Collection[str] = tuple(MARTS)) -> None:
    """Rebuild the views, the star schema and the given marts without running tests.

    Gold depends only on the staging views: the fact table needs the customer key, not the enriched attributes.
    """
    warehouse.create_schemas()
    build_silver(warehouse, _STAGING_VIEWS)
    run_concurrently(
        warehouse.spark,
        lambda: _build_gold(warehouse, marts),
        lambda: build_silver(warehouse, _ENRICHED_VIEWS),
    )


def build_and_test(warehouse: Warehouse, stop_on_failure: bool = False) -> DataFrame:
    """Rebuild all models, run their tests and write the results to the `model_tests` report.

    With `stop_on_failure`, each step must pass its tests before downstream steps run. Every model is
    fully overwritten, so an interrupted build is safe to rerun.
    """
    if stop_on_failure:
        return _build_fail_fast(warehouse)

    def build_and_test_gold() -> DataFrame:
        _build_gold(warehouse)
        return _run_tests(warehouse, GOLD_TABLES)

    def build_and_test_silver() -> DataFrame:
        build_silver(warehouse, _ENRICHED_VIEWS)
        return _run_tests(warehouse, SILVER_VIEWS)

    warehouse.create_schemas()
    build_silver(warehouse, _STAGING_VIEWS)
    results = union_all(
        run_concurrently(warehouse.spark, build_and_test_gold, build_and_test_silver)
    )
    _report_test_results(warehouse, results)
    return results


def _build_fail_fast(warehouse: Warehouse) -> DataFrame:
    steps = {
        build_silver: SILVER_VIEWS,
        build_dimensions: star.DIMENSION_KEYS,
        build_fact: [FACT_TABLE],
        build_marts: MARTS,
    }
    warehouse.create_schemas()
    results = []
    for step, models in steps.items():
        step(warehouse)
        results.append(_run_tests(warehouse, models))
        if failed_tests := _report_test_results(warehouse, union_all(results)):
            raise FailedTestsError(
                f"The build stopped at failed tests: {', '.join(failed_tests)}"
            )
    return union_all(results)


def _run_tests(warehouse: Warehouse, models: Collection[str]) -> DataFrame:
    selected_tests = [tests for tests in DECLARED_TESTS if tests.model in models]
    return run_model_tests(
        warehouse.spark, partial(read_model, warehouse), selected_tests
    )


def _report_test_results(warehouse: Warehouse, results: DataFrame) -> list[str]:
    write_csv(results.coalesce(1), warehouse.reports, "model_tests")
    failed_tests = [
        f"{r.test} on {r.model}.{r.column_name}"
        for r in results.collect()
        if r.status != "PASS"
    ]
    if failed_tests:
        log.warning(
            "%d model tests failed: %s", len(failed_tests), ", ".join(failed_tests)
        )
    return failed_tests


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the layer, object type, row count and column count of each stored model."""

    def describe_model(catalog_entry: tuple[str, str, str]) -> tuple:
        layer, name, object_type = catalog_entry
        df = warehouse.table(layer, name)
        return name, layer, object_type, df.count(), len(df.columns)

    models = [
        catalog_entry
        for catalog_entry in warehouse.objects()
        if catalog_entry[1] in MODELS
    ]
    return create_local_dataframe(
        warehouse.spark,
        map_concurrently(warehouse.spark, describe_model, models),
        "model string, layer string, stored_as string, row_count bigint, column_count int",
    )
