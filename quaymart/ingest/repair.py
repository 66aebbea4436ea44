"""Repair bronze tables that were loaded with raw file headers as column names."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymart.functions.headers import SOURCE_ALIASES, Aliases, normalize_unique_names
from quaymart.operators.concurrency import map_concurrently
from quaymart.sources.catalog import BRONZE, Warehouse
from quaymart.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Columns that the staging views expect in a repaired table.
EXPECTED_COLUMNS = (
    "customer_id",
    "product_card_id",
    "product_category_id",
    "product_name",
    "order_id",
    "order_item_id",
    "order_item_cardprod_id",
    "order_date_dateorders",
    "shipping_date_dateorders",
    "market",
    "shipping_mode",
    "delivery_status",
    "late_delivery_risk",
)

# Spark can't store two columns whose names differ only in case. A loader that renames a column
# for that reason keeps the original header in the column's metadata under this key.
HEADER_KEY = "header"


def normalize_columns(
    warehouse: Warehouse, tables: Sequence[str], aliases: Aliases = SOURCE_ALIASES
) -> DataFrame:
    """Rename the columns of the given bronze tables to unique, normalized names and return one row per column.

    A table is replaced only after its renamed copy is fully written and the row counts match. A missing
    table fails the job before any table is changed. Files with the same header should share one table,
    partitioned by file, so they are copied and counted together. The partition column is not renamed.
    """
    spark = warehouse.spark
    originals = map_concurrently(
        spark, lambda table: (table, warehouse.table(BRONZE, table)), tables
    )
    column_mappings = map_concurrently(
        spark, lambda original: _normalize(warehouse, *original, aliases), originals
    )
    return create_local_dataframe(
        spark,
        [column for mapping in column_mappings for column in mapping],
        "table_name string, position int, old_name string, new_name string, row_count bigint",
    )


def _normalize(
    warehouse: Warehouse, table: str, df: DataFrame, aliases: Aliases
) -> list[tuple]:
    partition_col = warehouse.partition_column(BRONZE, table)
    old_names = [
        field.metadata.get(HEADER_KEY, field.name)
        for field in df.schema
        if field.name != partition_col
    ]
    new_names = normalize_unique_names(old_names, aliases)
    new_names_iter = iter(new_names)
    names = [
        name if name == partition_col else next(new_names_iter) for name in df.columns
    ]
    positional_df = df.toDF(*(f"c{index}" for index in range(len(names))))
    renamed_df = positional_df.select(
        *(col(f"c{i}").alias(name, metadata={}) for i, name in enumerate(names))
    )

    staged = warehouse.stage(BRONZE, table, renamed_df, partition_col)
    expected_count = df.count()
    staged_count = staged.rows.count()
    if staged_count != expected_count:
        raise RuntimeError(
            f"The renamed copy of {table} has {staged_count} rows instead of {expected_count}"
        )
    warehouse.commit(staged)

    name_pairs = list(zip(old_names, new_names, strict=True))
    log.info("Renamed the columns of %s (%d rows): %s", table, staged_count, name_pairs)
    if missing := [name for name in EXPECTED_COLUMNS if name not in new_names]:
        log.warning("%s lacks the columns %s", table, ", ".join(missing))
    return [
        (table, position, old, new, staged_count)
        for position, (old, new) in enumerate(name_pairs, start=1)
    ]
