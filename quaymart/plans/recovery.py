"""Full warehouse recovery from raw files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quaymart.ingest.load import restore
from quaymart.ingest.repair import normalize_columns
from quaymart.plans.build import build_models
from quaymart.quality.inspection import check_objects, describe_bronze
from quaymart.sources.catalog import ORDERS_RAW, Warehouse
from quaymart.sources.csv_files import write_csv

log = logging.getLogger(__name__)


def recover(source_path: str, warehouse: Warehouse) -> DataFrame:
    """Restore bronze without validation, normalize and verify its column names, and build every model.

    Returns each object's row count and the number of fact rows missing date keys, and writes them to a
    report. Every step overwrites its output, so an interrupted job is safe to rerun.
    """
    restored_count = restore(source_path, warehouse).count()
    rename_report = normalize_columns(warehouse, [ORDERS_RAW])
    log.info(
        "Bronze had %d rows before the repair and has %d after it",
        restored_count,
        rename_report.first().row_count,
    )
    write_csv(
        describe_bronze(warehouse).coalesce(1), warehouse.reports, "bronze_columns"
    )
    build_models(warehouse)
    integrity_report = check_objects(warehouse)
    write_csv(integrity_report.coalesce(1), warehouse.reports, "layer_integrity")
    return integrity_report
