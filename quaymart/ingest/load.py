"""Load extracts into the bronze table through the validated daily load or the emergency restore."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quaymart.functions.headers import (
    SOURCE_ALIASES,
    Aliases,
    normalize_unique_names,
    normalize_names,
)
from quaymart.functions.numbers import try_cast_exact, is_blank
from quaymart.operators.concurrency import map_concurrently
from quaymart.operators.joins import lookup
from quaymart.operators.sizing import materialize
from quaymart.quality import load_rules
from quaymart.quality.inspection import REQUIRED_BRONZE_COLUMNS
from quaymart.sources import extracts
from quaymart.sources.catalog import BRONZE, ORDERS_RAW, Warehouse
from quaymart.sources.schemas import ORDER_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Result of a load. If `succeeded` is false, no file passed validation and bronze is unchanged."""

    succeeded: bool
    extracts: DataFrame
    report_path: str
    mirrored_rows: int | None = None


def ingest(
    source: str,
    warehouse: Warehouse,
    bounds: load_rules.RowCountBounds = load_rules.EXTRACT_ROW_BOUNDS,
    mirror: Warehouse | None = None,
    aliases: Aliases = SOURCE_ALIASES,
) -> IngestionResult:
    """Overwrite the bronze table with the files in `source` that pass every load rule.

    Each file is validated independently, gets a JSON report and is loaded in full or not at all. Lines
    are parsed once; the rules then read only the columns they need. The table is copied to `mirror`, if set.
    """
    lines_df = extracts.read_source(warehouse.spark, source)
    parsed = extracts.parse_extracts(lines_df, normalize_names, aliases)
    parsed = extracts.ParsedExtracts(
        parsed.files, materialize(parsed.lines.drop("fields"))
    )
    validation_df = materialize(_validate_extracts(parsed, bounds))
    report_path = load_rules.write_reports(
        validation_df, warehouse.reports, ["extract_id"]
    )

    if validation_df.filter("status = 'PASS'").isEmpty():
        log.error(
            "No extract passed, so the bronze table stays as it is. See %s", report_path
        )
        return IngestionResult(
            False, _summarize_load(validation_df, parsed.rows().limit(0)), report_path
        )

    with_status_df = lookup(
        parsed.rows(), validation_df.select("extract_id", "status"), "extract_id"
    )
    valid_df = with_status_df.filter("status = 'PASS'").select(
        *ORDER_COLUMNS, "extract_id"
    )
    bronze_df = warehouse.replace_table(BRONZE, ORDERS_RAW, valid_df)
    mirrored_rows = _mirror_bronze(bronze_df, mirror) if mirror else None
    return IngestionResult(
        True, _summarize_load(validation_df, bronze_df), report_path, mirrored_rows
    )


def _validate_extracts(
    parsed: extracts.ParsedExtracts, bounds: load_rules.RowCountBounds
) -> DataFrame:
    line_counts_df = parsed.lines.groupBy("extract_id").agg(
        expr("count(*) - 1 AS data_lines"),
        expr("count_if(NOT readable) - 1 AS malformed_lines"),
    )
    rule_results_df = load_rules.check_loads(
        parsed.rows(), parsed.files, ["extract_id"], bounds
    )
    failed_count_expr = "size(filter(results, result -> NOT result.success))"
    return rule_results_df.join(line_counts_df, "extract_id").selectExpr(
        "*",
        f"if(malformed_lines > 0, 'MALFORMED', if({failed_count_expr} > 0, 'FAIL', 'PASS')) AS status",
        f"if(malformed_lines > 0, NULL, {failed_count_expr}) AS failed_rules",
    )


def _summarize_load(validation_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    load_stats_df = bronze_df.groupBy("extract_id").agg(
        count("*").alias("rows_loaded"),
        F.sum("sales_per_customer").alias("sales_loaded"),
    )
    files_df = validation_df.select(
        "extract_id", "data_lines", "status", "failed_rules"
    )
    return files_df.join(load_stats_df, "extract_id", "left").fillna(
        0, ["rows_loaded", "sales_loaded"]
    )


def _mirror_bronze(bronze_df: DataFrame, mirror: Warehouse) -> int | None:
    try:
        row_count = mirror.replace_table(BRONZE, ORDERS_RAW, bronze_df).count()
    except Exception:
        log.exception(
            "The copy to %s failed; the load itself is complete", mirror.location
        )
        return None
    log.info("Copied %d bronze rows to %s", row_count, mirror.location)
    return row_count


def restore(
    source: str, warehouse: Warehouse, aliases: Aliases = SOURCE_ALIASES
) -> DataFrame:
    """Overwrite the bronze table with all parseable rows in `source`, skipping validation.

    The source is CSV, or Parquet containing either archived CSV lines or order rows. Malformed lines
    and rows that fail a numeric cast are dropped and counted. Missing columns are filled with null,
    with a warning if the models require them.
    """
    source_df = extracts.read_source(warehouse.spark, source)
    if extracts.has_line_columns(source_df):
        parsed = extracts.parse_extracts(source_df, aliases=aliases)
        header_count = 0
        layouts_df = parsed.files.groupBy("present").agg(
            count("*"), F.min("extract_id")
        )
        for present_cols, file_count, first_extract_id in layouts_df.toLocalIterator():
            _warn_missing_columns(
                present_cols, f"{first_extract_id} (and {file_count - 1} more files)"
            )
            header_count += file_count
        orders_df = parsed.rows().select(*ORDER_COLUMNS, "extract_id")
    else:
        source_df = source_df.toDF(*normalize_unique_names(source_df.columns, aliases))
        header_count = 0
        _warn_missing_columns(source_df.columns, source)
        orders_df = _cast_to_bronze_schema(source_df)
    bronze_df = warehouse.replace_table(BRONZE, ORDERS_RAW, orders_df)
    restored_count, source_count = map_concurrently(
        warehouse.spark, lambda df: df.count(), [bronze_df, source_df]
    )
    log.info(
        "Restored %d rows and %d columns from %s: %s",
        restored_count,
        len(bronze_df.columns),
        source,
        dict(bronze_df.dtypes),
    )
    if dropped_count := source_count - header_count - restored_count:
        log.warning("Dropped %d unreadable rows of %s", dropped_count, source)
    return bronze_df


def _warn_missing_columns(present_cols: Collection[str], source_label: str) -> None:
    if missing_cols := [
        name for name in REQUIRED_BRONZE_COLUMNS if name not in present_cols
    ]:
        log.warning(
            "%s lacks the columns %s; they are null",
            source_label,
            ", ".join(missing_cols),
        )


def _cast_to_bronze_schema(df: DataFrame) -> DataFrame:
    select_exprs = []
    predicates = ["true"]
    source_types = dict(df.dtypes)
    for name, data_type in ORDER_COLUMNS.items():
        if name not in source_types:
            select_exprs.append(f"CAST(NULL AS {data_type})")
        elif source_types[name] == data_type:
            select_exprs.append(name)
        else:
            select_exprs.append(try_cast_exact(name, data_type))
            predicates.append(f"({is_blank(name)} OR {select_exprs[-1]} IS NOT NULL)")
    return (
        df.filter(" AND ".join(predicates))
        .selectExpr(*select_exprs)
        .toDF(*ORDER_COLUMNS)
    )
