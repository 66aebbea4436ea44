"""Daily pipeline from CSV extracts to the published warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from quaymart.functions.headers import SOURCE_ALIASES, Aliases
from quaymart.ingest.load import ingest
from quaymart.operators.concurrency import run_concurrently
from quaymart.plans.build import build_and_test
from quaymart.plans.publish import publish
from quaymart.quality.load_rules import EXTRACT_ROW_BOUNDS, RowCountBounds
from quaymart.quality.reconcile import reconcile_kpis, reconcile_layers
from quaymart.sources.catalog import GOLD, Warehouse
from quaymart.sources.csv_files import write_csv
from quaymart.warehouse.marts import EXECUTIVE_MART, KPI_MART, MARTS
from quaymart.warehouse.models import FACT_TABLE, read_model


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a daily run: whether all data was published, and the currently published executive summary."""

    succeeded: bool
    summary: DataFrame


def run_daily(
    source_path: str,
    warehouse: Warehouse,
    target_warehouse: Warehouse,
    bounds: RowCountBounds = EXTRACT_ROW_BOUNDS,
    stop_on_failure: bool = False,
    aliases: Aliases = SOURCE_ALIASES,
) -> DailyRunResult:
    """Load, build, test, reconcile and publish. Each step writes a report to the warehouse.

    Every step overwrites its output, so the job is safe to rerun after an interruption at any point.
    If no extract passes validation, the previously published data is left unchanged.
    """
    if not ingest(source_path, warehouse, bounds, aliases=aliases).succeeded:
        return DailyRunResult(False, _read_published_summary(target_warehouse))
    build_and_test(warehouse, stop_on_failure)

    read = partial(read_model, warehouse)
    reports_dir = warehouse.reports
    run_concurrently(
        warehouse.spark,
        lambda: write_csv(
            reconcile_layers(read).coalesce(1), reports_dir, "layer_reconciliation"
        ),
        lambda: write_csv(
            reconcile_kpis(read(FACT_TABLE), read(KPI_MART)).coalesce(1),
            reports_dir,
            "kpi_reconciliation",
        ),
    )
    publish_results = publish(warehouse, target_warehouse, execute=True)
    write_csv(publish_results.coalesce(1), reports_dir, "publication")
    return DailyRunResult(
        publish_results.filter("status != 'PASS'").isEmpty(),
        _read_published_summary(target_warehouse),
    )


def _read_published_summary(target_warehouse: Warehouse) -> DataFrame:
    if target_warehouse.exists(GOLD, EXECUTIVE_MART):
        return target_warehouse.table(GOLD, EXECUTIVE_MART)
    return MARTS[EXECUTIVE_MART].empty(target_warehouse.spark)
