"""Publish models to a target warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaymart.operators.concurrency import map_concurrently
from quaymart.sources.catalog import Warehouse
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse import silver
from quaymart.warehouse.models import LAYER_BY_MODEL, MODELS, read_model

_ENRICHED = "int_order_enriched"
_METRICS = "int_delivery_metrics"


def publish(
    source: Warehouse,
    target: Warehouse,
    execute: bool = False,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Copy each model to `target` as a table and verify its row count. This is a dry run unless `execute` is set.

    Views are materialized as tables, so the published copy doesn't depend on the source. Delivery
    metrics are derived from the published enriched items to avoid running their joins twice.
    """
    if source.location == target.location or source.prefix == target.prefix:
        raise ValueError("The target needs a location and a schema prefix of its own")

    derived_models = [_METRICS] if {_ENRICHED, _METRICS} <= set(models) else []

    def publish_model(model: str) -> tuple:
        layer = LAYER_BY_MODEL[model]
        df = read_model(source, model)
        source_count = df.count()
        if not execute:
            return "dry_run", model, layer, source_count, None, "PLAN"
        if model in derived_models:
            df = silver.int_delivery_metrics(read_model(target, _ENRICHED))
        target_count = target.replace_table(layer, model, df).count()
        return (
            "execute",
            model,
            layer,
            source_count,
            target_count,
            "PASS" if target_count == source_count else "CHECK",
        )

    return create_local_dataframe(
        source.spark,
        [
            *map_concurrently(
                source.spark,
                publish_model,
                [model for model in models if model not in derived_models],
            ),
            *map(publish_model, derived_models),
        ],
        "mode string, model string, layer string, source_rows bigint, target_rows bigint, status string",
    )
