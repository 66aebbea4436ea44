import json
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest

from quaymart.functions.headers import NO_ALIASES
from quaymart.ingest import load, merge, queries, repair
from quaymart.quality.load_rules import RowCountBounds
from quaymart.session import session_setting
from quaymart.sources.catalog import BRONZE, ORDERS_RAW, MissingObjectError, Warehouse
from quaymart.sources.schemas import ORDER_COLUMNS
from quaymart.sources.tables import create_local_dataframe, table_path
from tests import extract_files
from tests.comparison import collect_sorted_rows
from tests.samples import (
    SimulatedCrash,
    build_csv_extract,
    order,
    orders,
    inject_failure,
    create_updates_df,
)


def write_csv_files(directory: Path, **files: bytes) -> str:
    directory.mkdir()
    for name, content in files.items():
        (directory / f"{name}.csv").write_bytes(content)
    return f"{directory}/*.csv"


def test_extract_validation_matches_python_reference(spark, medium_dir):
    expected = []
    for extract_id, lines in sorted(
        extract_files.read_extract_files(medium_dir).items()
    ):
        status, failed_rule_count = extract_files.verdict(lines)
        sales = [
            row["sales_per_customer"]
            for row in extract_files.parse_valid_rows(lines)
            if status == "PASS"
        ]
        expected.append(
            (
                extract_id,
                len(lines) - 1,
                status,
                failed_rule_count,
                len(sales),
                pytest.approx(sum(sales)),
            )
        )
    assert {row[2] for row in expected} == {"PASS", "FAIL", "MALFORMED"}
    assert collect_sorted_rows(queries.ingest_extracts(spark, medium_dir)) == expected


def test_restored_table_matches_python_reference(warehouse, medium_dir, either_size):
    expected = Counter(
        (*row.values(), extract_id)
        for extract_id, lines in extract_files.read_extract_files(medium_dir).items()
        for row in extract_files.parse_valid_rows(lines)
    )
    assert (
        Counter(
            collect_sorted_rows(
                load.restore(table_path(medium_dir, "extract_lines"), warehouse)
            )
        )
        == expected
    )


def test_ingest_is_all_or_nothing_per_file(spark, warehouse, tmp_path):
    source = write_csv_files(
        tmp_path / "in",
        long=build_csv_extract(*map(order, range(200)), line_end="\r\n"),
        reordered=build_csv_extract(
            order(7), columns=["note", *sorted(ORDER_COLUMNS), "market"]
        ),
        repeats=build_csv_extract(order(1), order(1), order(2, market="europe")),
        no_market=build_csv_extract(
            order(1), columns=[name for name in ORDER_COLUMNS if name != "market"]
        ),
        header_only=build_csv_extract(),
        too_long=build_csv_extract(*map(order, range(201))),
        blank_line=build_csv_extract(order(1)) + b"\n",
        second_header=build_csv_extract(order(1)) + build_csv_extract(order(2)),
        words=build_csv_extract(order(1), order(2, order_item_quantity="two")),
    )
    mirror = Warehouse(spark, tmp_path / "mirror")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "8192"):
        result = load.ingest(source, warehouse, RowCountBounds(1, 200), mirror)

    assert {Path(row[0]).stem: row[1:5] for row in result.extracts.collect()} == {
        "long": (200, "PASS", 0, 200),
        "reordered": (1, "PASS", 0, 1),
        "repeats": (3, "FAIL", 2, 0),
        "no_market": (1, "FAIL", 3, 0),
        "header_only": (0, "FAIL", 1, 0),
        "too_long": (201, "FAIL", 1, 0),
        "blank_line": (2, "MALFORMED", None, 0),
        "second_header": (3, "MALFORMED", None, 0),
        "words": (2, "MALFORMED", None, 0),
    }
    loaded_rows = collect_sorted_rows(
        warehouse.table(BRONZE, ORDERS_RAW), *ORDER_COLUMNS
    )
    assert loaded_rows == collect_sorted_rows(
        orders(spark, order(7), *map(order, range(200)))
    )
    assert result.succeeded and result.mirrored_rows == 201

    reports = [
        json.loads(file.read_text())
        for file in (tmp_path / "warehouse/reports").rglob("*.json")
    ]
    assert len(reports) == 9 and all(
        report["total_rules"] == len(report["results"]) == 26 for report in reports
    )
    assert sorted(
        report["passed_rules"] for report in reports if report["status"] == "FAIL"
    ) == [23, 24, 25, 25]


def test_ingest_preserves_existing_table_when_all_files_fail(
    spark, warehouse, tmp_path
):
    warehouse.replace_table(BRONZE, ORDERS_RAW, orders(spark, order(5)))
    result = load.ingest(
        write_csv_files(tmp_path / "in", bad=build_csv_extract(order(None))), warehouse
    )
    assert not result.succeeded and collect_sorted_rows(
        result.extracts, "status", "rows_loaded"
    ) == [("FAIL", 0)]
    assert collect_sorted_rows(
        warehouse.table(BRONZE, ORDERS_RAW), "order_item_id"
    ) == [(5,)]


def test_mirror_failure_does_not_fail_ingest(spark, warehouse, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    mirror = Warehouse(spark, tmp_path / "file")
    result = load.ingest(
        write_csv_files(tmp_path / "in", good=build_csv_extract(order(1))),
        warehouse,
        mirror=mirror,
    )
    assert result.succeeded and result.mirrored_rows is None


def test_restore_resolves_header_aliases_and_logs_missing_columns(
    warehouse, tmp_path, caplog
):
    source = write_csv_files(
        tmp_path / "in",
        old=b"Order Item Id,Days for shipping (real),Days For Shipping Real\n1,4,x\n2\n",
    )
    assert collect_sorted_rows(
        load.restore(source, warehouse), "days_for_shipping_real"
    ) == [(4,)]
    assert "old.csv (and 0 more files) lacks the columns order_id" in caplog.text
    assert "Dropped 1 unreadable rows" in caplog.text
    assert load.restore(source, warehouse, NO_ALIASES).isEmpty()


def test_restore_drops_and_counts_parquet_rows_with_cast_failures(
    spark, warehouse, tmp_path, caplog
):
    rows = [
        ("9007199254740993", 3.0, " 1.5 "),
        ("2", 3.7, "1"),
        ("many", 1.0, "1"),
        ("4", None, "NaN"),
        ("5", 0.0, ""),
    ]
    path = str(tmp_path / "backup.parquet")
    create_local_dataframe(
        spark, rows, "order_item_id string, order_item_quantity double, sales string"
    ).write.parquet(path)
    restored_rows = collect_sorted_rows(
        load.restore(path, warehouse), "order_item_id", "order_item_quantity", "sales"
    )
    assert restored_rows == [(5, 0, None), (9007199254740993, 3, 1.5)]
    assert "Dropped 3 unreadable rows" in caplog.text


def test_restore_bronze_returns_parseable_rows(spark, small_dir):
    files = extract_files.read_extract_files(small_dir)
    expected = [
        (extract_id, row["order_item_id"])
        for extract_id in files
        for row in extract_files.parse_valid_rows(files[extract_id])
    ]
    assert Counter(
        collect_sorted_rows(
            queries.restore_bronze(spark, small_dir), "extract_id", "order_item_id"
        )
    ) == Counter(expected)


def test_restore_accepts_parquet_and_rejects_unsupported_extensions(
    spark, warehouse, tmp_path
):
    path = str(tmp_path / "backup.parquet")
    create_local_dataframe(
        spark, [(3, "USCA", "x")], "`Order Item Id` int, MARKET string, extra string"
    ).write.parquet(path)
    restored_df = load.restore(path, warehouse)
    assert dict(restored_df.dtypes) == ORDER_COLUMNS
    assert collect_sorted_rows(restored_df, "order_item_id", "market", "sales") == [
        (3, "USCA", None)
    ]
    with pytest.raises(ValueError, match="Only .csv and .parquet"):
        load.restore(str(tmp_path / "backup.xlsx"), warehouse)


def test_normalize_columns_preserves_values_and_recovers_from_crash(
    spark, warehouse, monkeypatch, caplog
):
    raw_df = create_local_dataframe(
        spark, [(1, " a", None)] * 2, "`Order-Item.Id` int, Note string, third string"
    )
    warehouse.replace_table(
        BRONZE, "raw", raw_df.withMetadata("third", {repair.HEADER_KEY: "NOTE"})
    )
    with pytest.raises(MissingObjectError):
        repair.normalize_columns(warehouse, ["raw", "absent"])
    with inject_failure(monkeypatch, Warehouse, "commit"), pytest.raises(
        SimulatedCrash
    ):
        repair.normalize_columns(warehouse, ["raw"])
    assert warehouse.table(BRONZE, "raw").columns == raw_df.columns

    assert collect_sorted_rows(repair.normalize_columns(warehouse, ["raw"])) == [
        ("raw", 1, "Order-Item.Id", "order_item_id", 2),
        ("raw", 2, "Note", "note", 2),
        ("raw", 3, "NOTE", "note_2", 2),
    ]
    assert collect_sorted_rows(
        warehouse.table(BRONZE, "raw"), "order_item_id", "note", "note_2"
    ) == collect_sorted_rows(raw_df)
    assert "lacks the columns customer_id" in caplog.text
    assert (
        repair.normalize_columns(warehouse, ["raw"])
        .filter("old_name != new_name")
        .isEmpty()
    )


def test_merge_result_is_independent_of_batch_order(spark, either_size):
    initial_df = orders(spark, order(1), order(1), order(2), order(3))
    batches = [
        create_updates_df(
            spark, (11, 50, order(2, market=None)), (12, 10, order(4, market="old"))
        ),
        create_updates_df(
            spark,
            (13, 40, order(2, market="arrives later, changed earlier")),
            (14, 20, order(4, market="a")),
        ),
        create_updates_df(
            spark,
            (15, 20, order(4, market="b")),
            (15, 20, order(4, market="b")),
            (16, 1, order(3)),
        ),
    ]
    for batch_order in list(permutations(batches))[::2]:
        merged_df = initial_df
        for batch_df in [*batch_order, batch_order[0]]:
            merged_df = spark.createDataFrame(
                merge.merge_updates(merged_df, batch_df).toArrow()
            )
        assert collect_sorted_rows(
            merged_df, "order_item_id", "update_id", "action", "market"
        ) == [
            (1, None, "kept", "Europe"),
            (2, 11, "updated", None),
            (3, 16, "updated", "Europe"),
            (4, 15, "inserted", "b"),
        ]


def test_interrupted_upsert_preserves_existing_table(spark, warehouse, monkeypatch):
    warehouse.replace_table(BRONZE, ORDERS_RAW, orders(spark, order(1)))
    batch_df = create_updates_df(spark, (1, 1, order(2)))
    with inject_failure(monkeypatch, Warehouse, "commit"), pytest.raises(
        SimulatedCrash
    ):
        merge.upsert(warehouse, batch_df)
    assert warehouse.table(BRONZE, ORDERS_RAW).count() == 1
    assert collect_sorted_rows(
        merge.upsert(warehouse, batch_df), *ORDER_COLUMNS
    ) == collect_sorted_rows(orders(spark, order(1), order(2)))
