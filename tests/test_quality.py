import json
import logging
from pathlib import Path

import pytest

from quaymart.quality import inspection, load_rules, model_tests, profile, reconcile
from quaymart.quality.load_rules import RowCountBounds
from quaymart.quality.model_tests import ColumnTests
from quaymart.sources.catalog import BRONZE, GOLD, ORDERS_RAW, MissingObjectError
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse import marts, star
from tests.comparison import collect_sorted_rows
from tests.samples import order, orders


def test_validation_accepts_boundary_values(spark, tmp_path):
    orders_df = orders(
        spark,
        order(1, days_for_shipping_real=0, days_for_shipment_scheduled=5),
        order(
            2,
            days_for_shipping_real=10,
            days_for_shipment_scheduled=None,
            sales_per_customer=0.01,
        ),
    )
    validation = load_rules.validate(orders_df, str(tmp_path), RowCountBounds(2, 2))
    (report,) = (json.loads(file.read_text()) for file in tmp_path.rglob("*.json"))
    assert (
        validation.passed
        and report["status"] == "PASS"
        and report["passed_rules"] == 26
    )


def test_validation_counts_violations_and_fails_rules_for_missing_column(
    spark, tmp_path
):
    rows = [
        order(1, sales_per_customer=0.0),
        order(1, late_delivery_risk=2),
        order(1, shipping_mode=None),
        order(2),
    ]
    validation = load_rules.validate(orders(spark, *rows).drop("market"), str(tmp_path))
    assert not validation.passed
    assert collect_sorted_rows(
        validation.results.filter("NOT success"), "rule", "column_name", "observed"
    ) == [
        ("exists", "market", 0),
        ("in_range", "sales_per_customer", 1),
        ("in_set", "late_delivery_risk", 1),
        ("in_set", "market", 0),
        ("not_null", "market", 4),
        ("not_null", "shipping_mode", 1),
        ("row_count", "table_level", 4),
        ("unique", "order_item_id", 3),
    ]


def test_failure_counts_for_each_model_test_type(spark):
    rows = [
        (1, "a", 5),
        (1, "B", 6),
        (1, "B", 6),
        (2, "", None),
        (2, None, 6),
        (None, "a", 5),
        (None, "a", 7),
    ]
    models = {
        "items": create_local_dataframe(
            spark, rows, "id bigint, kind string, customer_key bigint"
        ),
        "dim_customer": create_local_dataframe(
            spark, [(5,), (5,), (9,), (None,)], "customer_key bigint"
        ),
    }
    column_tests = [
        ColumnTests("items", "id", unique=True),
        ColumnTests("items", "kind", accepted=("a", "b")),
        ColumnTests("items", "customer_key", dimension="dim_customer"),
        ColumnTests("dim_customer", "absent"),
    ]
    assert collect_sorted_rows(
        model_tests.run_model_tests(spark, models.get, column_tests),
        "column_name",
        "test",
        "failures",
    ) == [
        ("absent", "not_null", None),
        ("customer_key", "not_null", 1),
        ("customer_key", "relationships", 4),
        ("id", "not_null", 2),
        ("id", "unique", 2),
        ("kind", "accepted_values", 2),
        ("kind", "not_null", 1),
    ]


def test_reconciliation_detects_stale_kpi_mart(spark):
    def create_items_df(sales: float):
        orders_df = orders(
            spark, order(1, sales_per_customer=sales, order_profit_per_order=None)
        )
        return star.items_from_bronze(orders_df, ["customer_key"])

    reconciliation_df = reconcile.reconcile_kpis(
        create_items_df(20.00001), marts.supply_chain_kpi(create_items_df(20.0))
    )
    assert collect_sorted_rows(reconciliation_df.filter("status = 'CHECK'")) == [
        ("total_sales", 20.0, 20.0, "CHECK")
    ]
    assert ("total_profit", None, None, "PASS") in collect_sorted_rows(
        reconciliation_df
    )


def test_describe_bronze_reports_missing_columns_without_logging_pii(
    spark, warehouse, caplog
):
    # The email address is synthetic test data.
    orders_df = orders(spark, order(1, customer_email="someone@example.invalid"))
    warehouse.replace_table(
        BRONZE, ORDERS_RAW, orders_df.withColumnRenamed("market", "Market")
    )
    with caplog.at_level(logging.INFO, "quaymart"):
        description_df = inspection.describe_bronze(warehouse)
    assert collect_sorted_rows(
        description_df.filter("lower(column_name) = 'market'")
    ) == [
        ("Market", 9, "string", "INFO", 1),
        ("market", None, None, "MISSING", 1),
    ]
    assert "3/7/2022 9:05" in caplog.text and "example.invalid" not in caplog.text


def test_check_objects_continues_after_read_error(spark, warehouse):
    warehouse.replace_table(GOLD, "whole", spark.range(3))
    for file in warehouse.replace_table(GOLD, "damaged", spark.range(3)).inputFiles():
        Path(file.removeprefix("file://")).write_bytes(b"made-up damage")
    result_df = inspection.check_objects(
        warehouse, ["gold.whole", "gold.damaged", "gold.absent"]
    )
    assert collect_sorted_rows(
        result_df.selectExpr("object_name", "status", "row_count", "error IS NOT NULL")
    ) == [
        ("gold.absent", "ERROR", None, True),
        ("gold.damaged", "ERROR", None, True),
        ("gold.whole", "OK", 3, False),
    ]


def test_profile_requires_staging_view(warehouse, tmp_path):
    with pytest.raises(MissingObjectError, match="silver.stg_orders"):
        profile.profile_staging(warehouse, str(tmp_path))


def test_list_columns_reuses_shuffle_shared_by_views(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(value):
        call_count.add(1)
        return value

    spark.udf.register("counted", count_calls, "long")
    keys_df = spark.range(10).selectExpr("counted(id % 5) AS key").distinct()
    views = {
        "keys": keys_df,
        "odd_keys": keys_df.selectExpr("nullif(key % 2, 0) AS odd"),
    }
    warehouse.objects = lambda: [(GOLD, name, "view") for name in views]
    warehouse.table = lambda _, name: views[name]
    assert collect_sorted_rows(
        inspection.list_columns(warehouse), "column_name", "row_count", "null_count"
    ) == [
        ("key", 5, 0),
        ("odd", 5, 3),
    ]
    assert call_count.value == 10


def test_list_columns_includes_tables_and_views(spark, warehouse):
    warehouse.replace_table(
        BRONZE,
        "raw",
        create_local_dataframe(
            spark, [(1, None), (2, "")], "`Item.Id` int, note string"
        ),
    )
    warehouse.replace_view(
        GOLD, "notes", "SELECT nullif(note, '') AS note FROM {raw}", {"raw": BRONZE}
    )
    assert collect_sorted_rows(inspection.list_columns(warehouse)) == [
        ("bronze", "raw", "table", 1, "Item.Id", "int", 2, 0),
        ("bronze", "raw", "table", 2, "note", "string", 2, 1),
        ("gold", "notes", "view", 1, "note", "string", 2, 2),
    ]
