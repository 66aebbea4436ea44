"""Upsert incremental updates into the bronze table, keeping the latest version of each item.

The merged table is partitioned by order month. A merge rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    struct,
)

from quaymart.functions import dates
from quaymart.operators.sizing import (
    collect_at_most,
    is_broadcastable,
    ensure_size_stats,
    temporary_materializer,
)
from quaymart.sources.catalog import BRONZE, ORDERS_RAW, Warehouse
from quaymart.sources.schemas import ORDER_COLUMNS

_MERGE_KEY = "order_item_id"

# Version metadata stored for each item. Both columns are null for rows from the initial load.
VERSION_COLUMNS = ("changed_at", "update_id")

# The merged table's partition column; null for undated items.
STORED_MONTH = "stored_month"
_ORDER_MONTH_EXPR = dates.year_month(
    dates.utc_day(dates.parse_time("order_date_dateorders"))
)

# Covers all four-digit years, plus a few extra partitions for time zone offsets and undated rows.
_MAX_MONTHS = 12 * 10_000 + 3


def _with_version_columns(orders_df: DataFrame) -> DataFrame:
    return orders_df.selectExpr(
        *ORDER_COLUMNS,
        "CAST(NULL AS timestamp_ltz) AS changed_at",
        "bigint(NULL) AS update_id",
        "'kept' AS action",
    )


def is_merged(bronze_df: DataFrame) -> bool:
    """Return whether the table was produced by `merge_updates` and is therefore deduplicated."""
    return {*VERSION_COLUMNS, "action"} <= set(bronze_df.columns)


def merge_updates(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each item by `changed_at`, breaking ties by highest `update_id`.

    Rows retain their version, so replayed, late and out-of-order updates are safe. `action` records
    the change since the initial load: 'kept', 'updated' or 'inserted'. If the set of updated or
    duplicated keys is small enough to broadcast, only rows with those keys are shuffled.
    """
    columns = [*ORDER_COLUMNS, *VERSION_COLUMNS]
    incoming_df = updates_df.selectExpr(*columns, "'inserted' AS action")
    affected_keys_df = updates_df.select(_MERGE_KEY)
    if is_merged(bronze_df):
        current_df = bronze_df.select(*columns, "action")
    else:
        current_df = _with_version_columns(bronze_df)
        affected_keys_df = affected_keys_df.union(
            bronze_df.groupBy(_MERGE_KEY).count().filter("count > 1").select(_MERGE_KEY)
        )

    affected_keys_df = ensure_size_stats(affected_keys_df.distinct())
    if not is_broadcastable(affected_keys_df):
        return _get_latest_versions(current_df.unionByName(incoming_df))
    affected_df, unaffected_df = (
        current_df.join(broadcast(affected_keys_df), _MERGE_KEY, how)
        for how in ("semi", "anti")
    )
    return unaffected_df.unionByName(
        _get_latest_versions(affected_df.unionByName(incoming_df))
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_df = versions_df.groupBy(_MERGE_KEY).agg(
        max_by(
            struct(*ORDER_COLUMNS, *VERSION_COLUMNS), struct(*VERSION_COLUMNS)
        ).alias("item"),
        expr("bool_and(action = 'inserted') AS is_new"),
    )
    action_expr = "if(is_new, 'inserted', if(item.update_id IS NULL, 'kept', 'updated')) AS action"
    return latest_df.selectExpr("item.*", action_expr)


def is_partitioned_by_month(warehouse: Warehouse) -> bool:
    return warehouse.partition_column(BRONZE, ORDERS_RAW) == STORED_MONTH


def collect_months(df: DataFrame) -> set[str | None]:
    return {
        month
        for (month,) in collect_at_most(
            df.select(STORED_MONTH).distinct(), _MAX_MONTHS, "months"
        )
    }


def filter_by_months(bronze_df: DataFrame, months: Collection[str | None]) -> DataFrame:
    """Filter to the given months; partition pruning skips the rest."""
    return bronze_df.filter(
        coalesce(STORED_MONTH, lit("")).isin([month or "" for month in months])
    )


def upsert(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Atomically merge `updates_df` into the bronze table and return the table.

    An interrupted run leaves either the old or the new table. The first merge after a load does a
    full rewrite to deduplicate the rows and partition them by month.
    """
    bronze_df = warehouse.table(BRONZE, ORDERS_RAW)
    if not is_partitioned_by_month(warehouse):
        return warehouse.replace_table(
            BRONZE,
            ORDERS_RAW,
            _partition_by_month(merge_updates(bronze_df, updates_df)),
            STORED_MONTH,
        )

    with temporary_materializer(warehouse.spark) as materialize:
        changes_df = materialize(_filter_newer_updates(bronze_df, updates_df))
        months_expr = f"if(stored IS NULL, array({_ORDER_MONTH_EXPR}), array({_ORDER_MONTH_EXPR}, stored.{STORED_MONTH}))"
        if not (
            affected_months := collect_months(
                changes_df.selectExpr(f"explode({months_expr}) AS {STORED_MONTH}")
            )
        ):
            return bronze_df
        unchanged_partitions = {
            month: path
            for month, path in warehouse.partitions(BRONZE, ORDERS_RAW).items()
            if month not in affected_months
        }
        merged_df = _partition_by_month(
            merge_updates(filter_by_months(bronze_df, affected_months), changes_df)
        )
        return warehouse.commit(
            warehouse.stage(
                BRONZE,
                ORDERS_RAW,
                merged_df,
                STORED_MONTH,
                keeping=unchanged_partitions,
            )
        )


def _partition_by_month(df: DataFrame) -> DataFrame:
    """Partition by month and sort by merge key, so later merges can skip most data using Parquet statistics."""
    with_month_df = df.withColumn(STORED_MONTH, expr(_ORDER_MONTH_EXPR))
    return with_month_df.hint("rebalance", STORED_MONTH).sortWithinPartitions(
        STORED_MONTH, _MERGE_KEY
    )


def _filter_newer_updates(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return updates newer than their item's `stored` version, plus new items, for which `stored` is null."""
    keys_df = updates_df.select(_MERGE_KEY)
    in_range_df = bronze_df.filter(
        col(_MERGE_KEY).between(
            *keys_df.agg(F.min(_MERGE_KEY), F.max(_MERGE_KEY)).first()
        )
    )
    version = struct(
        col("changed_at").cast("timestamp_ltz").alias("changed_at"), "update_id"
    )
    stored = struct(version.alias("version"), STORED_MONTH).alias("stored")
    joined_df = updates_df.join(
        in_range_df.join(keys_df, _MERGE_KEY, "semi").select(_MERGE_KEY, stored),
        _MERGE_KEY,
        "left",
    )
    return joined_df.filter(isnull("stored") | (version > col("stored.version")))
