"""Reference implementation for checking the Spark jobs; parses extracts line by line with Python's csv module."""

from __future__ import annotations

import csv
from collections import defaultdict

import pyarrow.parquet as pq

from quaymart.functions.headers import normalize_unique_names, normalize_names
from quaymart.quality.load_rules import ACCEPTED_VALUES, CRITICAL_COLUMNS
from quaymart.sources.schemas import ORDER_COLUMNS

_PARSERS = {"string": str, "double": float, "int": int, "bigint": int}


def read_extract_files(data_dir: str) -> dict[int, list[list[str]]]:
    files = defaultdict(list)
    for line in (
        pq.read_table(f"{data_dir}/extract_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        files[line["extract_id"]].append(
            next(csv.reader([line["raw_line"].decode("latin-1")]), [])
        )
    return files


def parse_valid_rows(
    lines: list[list[str]], normalize_header=normalize_unique_names
) -> list[dict]:
    header, rows = normalize_header(lines[0]), []
    for fields in lines[1:]:
        try:
            record = dict(reversed(list(zip(header, fields, strict=True))))
            rows.append(
                {
                    c: _PARSERS[dtype](record[c]) if record.get(c) else None
                    for c, dtype in ORDER_COLUMNS.items()
                }
            )
        except ValueError:
            continue
    return rows


def verdict(lines: list[list[str]]) -> tuple[str, int | None]:
    """Return the file's validation status and the number of failed rules."""
    if len(parse_valid_rows(lines)) < len(lines) - 1:
        return "MALFORMED", None
    header = normalize_names(lines[0])
    rows = parse_valid_rows(lines, normalize_names)

    def get_non_null_values(column: str) -> list:
        return [row[column] for row in rows if row[column] is not None]

    rule_results = [
        *((column, True) for column in CRITICAL_COLUMNS),
        *(
            (column, len(get_non_null_values(column)) == len(rows))
            for column in CRITICAL_COLUMNS
        ),
        *(
            (column, set(get_non_null_values(column)) <= set(values))
            for column, values in ACCEPTED_VALUES.items()
        ),
        (
            "order_item_id",
            len(set(get_non_null_values("order_item_id")))
            == len(get_non_null_values("order_item_id")),
        ),
        (
            "days_for_shipping_real",
            all(
                0 <= days <= 10
                for days in get_non_null_values("days_for_shipping_real")
            ),
        ),
        (
            "days_for_shipment_scheduled",
            all(
                0 <= days <= 5
                for days in get_non_null_values("days_for_shipment_scheduled")
            ),
        ),
        (
            "sales_per_customer",
            all(amount > 0 for amount in get_non_null_values("sales_per_customer")),
        ),
    ]
    failure_count = sum(
        not (passed and column in header) for column, passed in rule_results
    ) + (not rows)
    return "FAIL" if failure_count else "PASS", failure_count
