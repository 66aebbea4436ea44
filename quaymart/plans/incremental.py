"""Incremental refresh of the executive summary, rewriting only the months affected by merges.

Each version of the summary records a snapshot of the bronze partitions it was built from. Comparing
that snapshot with the current partitions identifies the months to rewrite, regardless of what changed bronze.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quaymart.ingest import merge
from quaymart.operators.sizing import Materializer, temporary_materializer
from quaymart.sources import storage
from quaymart.sources.catalog import BRONZE, GOLD, ORDERS_RAW, Partitions, Warehouse
from quaymart.sources.schemas import TABLE_SCHEMAS
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import EXECUTIVE_MART, MARTS, MONTH

log = logging.getLogger(__name__)


def rebuild_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the summary from deduplicated bronze items, partitioned by month."""
    if not merge.is_partitioned_by_month(warehouse):
        merge.upsert(
            warehouse,
            create_local_dataframe(warehouse.spark, [], TABLE_SCHEMAS["order_updates"]),
        )
    return _commit(
        warehouse,
        MARTS[EXECUTIVE_MART].from_bronze(warehouse.table(BRONZE, ORDERS_RAW)),
        {},
    )


def merge_and_refresh(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into bronze, then refresh and return the stored summary."""
    merge.upsert(warehouse, updates)
    return refresh_summary(warehouse)


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Rewrite months with changed items or with orders from customers added to or removed from the dimension.

    Falls back to a full rebuild if the summary's source partitions were not recorded or no longer exist.
    """
    spark = warehouse.spark
    snapshot = warehouse.note(GOLD, EXECUTIVE_MART)
    if snapshot is None or not merge.is_partitioned_by_month(warehouse):
        return rebuild_summary(warehouse)
    previous_partitions = dict(snapshot)
    current_partitions = warehouse.partitions(BRONZE, ORDERS_RAW)
    if not (
        changed_months := {
            month
            for month in previous_partitions | current_partitions
            if previous_partitions.get(month) != current_partitions.get(month)
        }
    ):
        return warehouse.table(GOLD, EXECUTIVE_MART)
    replaced_paths = [
        previous_partitions[month]
        for month in changed_months & previous_partitions.keys()
    ]
    if changed_months >= current_partitions.keys() or not all(
        storage.exists(spark, path) for path in replaced_paths
    ):
        return rebuild_summary(warehouse)

    bronze = warehouse.table(BRONZE, ORDERS_RAW)
    new_df = merge.filter_by_months(bronze, changed_months)
    unchanged_df = merge.filter_by_months(
        bronze, current_partitions.keys() - changed_months
    )
    with temporary_materializer(spark) as materialize:
        known_ids, added_or_removed_ids = _find_affected_customers(
            spark.read.parquet(*replaced_paths) if replaced_paths else new_df.limit(0),
            new_df,
            unchanged_df,
            materialize,
        )
        if not added_or_removed_ids.isEmpty():
            changed_months |= merge.collect_months(
                unchanged_df.join(
                    added_or_removed_ids.toDF("order_customer_id"),
                    "order_customer_id",
                    "semi",
                )
            )
            known_ids = bronze.select("customer_id")
        dimensions = {"dim_customer": known_ids.toDF("customer_key").distinct()}
        summary_df = MARTS[EXECUTIVE_MART].from_bronze(
            merge.filter_by_months(bronze, changed_months), dimensions=dimensions
        )
        log.info("Rewriting %d months of the executive summary", len(changed_months))
        summary_partitions = warehouse.partitions(GOLD, EXECUTIVE_MART)
        return _commit(
            warehouse,
            summary_df,
            {
                month: path
                for month, path in summary_partitions.items()
                if month not in changed_months
            },
        )


def _find_affected_customers(
    old_df: DataFrame,
    new_df: DataFrame,
    unchanged_df: DataFrame,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the known customer IDs relevant to the changed months, and the IDs added to or removed from bronze.

    The unchanged months are scanned once, for a single column, and filtered to the candidate IDs before any shuffle.
    """
    old_ids, new_ids = (df.select("customer_id").dropna() for df in (old_df, new_df))
    changed_ids = old_ids.subtract(new_ids).union(new_ids.subtract(old_ids))
    candidate_ids = materialize(
        changed_ids.union(new_df.select("order_customer_id").dropna().subtract(new_ids))
    )
    ids_in_unchanged_months = candidate_ids
    if not candidate_ids.isEmpty():
        ids_in_unchanged_months = materialize(
            unchanged_df.select("customer_id")
            .join(candidate_ids, "customer_id", "semi")
            .distinct()
        )
    return new_ids.union(ids_in_unchanged_months), materialize(
        changed_ids.subtract(ids_in_unchanged_months)
    )


def _commit(
    warehouse: Warehouse, summary_df: DataFrame, retained_partitions: Partitions
) -> DataFrame:
    snapshot = list(warehouse.partitions(BRONZE, ORDERS_RAW).items())
    return warehouse.commit(
        warehouse.stage(
            GOLD, EXECUTIVE_MART, summary_df, MONTH, retained_partitions, note=snapshot
        )
    )
