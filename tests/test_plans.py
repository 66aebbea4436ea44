from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quaymart.ingest import merge, repair
from quaymart.plans import build, daily, exports, incremental, queries, recovery
from quaymart.plans.publish import publish
from quaymart.sources.catalog import BRONZE, GOLD, ORDERS_RAW, SILVER, Warehouse
from quaymart.warehouse.marts import EXECUTIVE_MART, FEATURE_MART, MARTS
from quaymart.warehouse.models import FACT_TABLE, MODELS, read_model
from tests import extract_files
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import (
    SimulatedCrash,
    run_reference_sql,
    build_csv_extract,
    order,
    orders,
    inject_failure,
    create_updates_df,
)


def test_rerun_after_crash_builds_all_models(
    spark, untidy_dir, monkeypatch, either_size
):
    warehouse = queries.create_bronze_warehouse(spark, untidy_dir)
    with inject_failure(monkeypatch, Warehouse, "commit", at_call=3), pytest.raises(
        SimulatedCrash
    ):
        build.build_models(warehouse)
    build.build_models(warehouse)
    for name in MODELS:
        assert_same_rows(
            read_model(warehouse, name), run_reference_sql(untidy_dir, name)
        )


def test_stop_on_failure_skips_downstream_models(spark, warehouse):
    warehouse.replace_table(
        BRONZE,
        ORDERS_RAW,
        orders(spark, order(1), order(2, order_date_dateorders="soon")),
    )
    with pytest.raises(
        build.FailedTestsError, match="not_null on fct_order_items.order_date_key"
    ):
        build.build_and_test(warehouse, stop_on_failure=True)
    assert warehouse.exists(GOLD, FACT_TABLE) and not warehouse.exists(
        GOLD, EXECUTIVE_MART
    )


def test_build_from_empty_bronze_table_passes_model_tests(spark, warehouse):
    warehouse.replace_table(BRONZE, ORDERS_RAW, orders(spark))
    assert (
        collect_sorted_rows(build.build_and_test(warehouse), "status")
        == [("PASS",)] * 52
    )


def test_dry_run_writes_nothing_and_publish_materializes_views(
    spark, warehouse, tmp_path
):
    warehouse.replace_table(BRONZE, ORDERS_RAW, orders(spark, order(1), order(1)))
    build.build_silver(warehouse)
    target = Warehouse(spark, tmp_path / "published")
    assert collect_sorted_rows(
        publish(warehouse, target, models=["stg_orders"]), "status"
    ) == [("PLAN",)]
    assert not (tmp_path / "published").exists()

    for _ in range(2):
        assert collect_sorted_rows(
            publish(warehouse, target, True, ["stg_orders"]), "target_rows", "status"
        ) == [(2, "PASS")]
    warehouse.replace_table(BRONZE, ORDERS_RAW, orders(spark))
    assert (
        target.objects() == [(SILVER, "stg_orders", "table")]
        and read_model(target, "stg_orders").count() == 2
    )
    with pytest.raises(ValueError, match="of its own"):
        publish(warehouse, warehouse)


def test_daily_job_publishes_summary_of_valid_extracts(spark, medium_dir, tmp_path):
    files = extract_files.read_extract_files(medium_dir).values()
    valid_files = [
        lines for lines in files if extract_files.verdict(lines)[0] == "PASS"
    ]
    rows = [
        row for lines in valid_files for row in extract_files.parse_valid_rows(lines)
    ]
    pq.write_table(orders(spark, *rows).toArrow(), tmp_path / "orders_raw.parquet")
    assert_same_rows(
        queries.daily_refresh(spark, medium_dir),
        run_reference_sql(tmp_path, EXECUTIVE_MART),
    )


def test_daily_job_recovers_from_crash_and_rejects_invalid_extract(
    spark, warehouse, tmp_path, monkeypatch
):
    target = Warehouse(spark, tmp_path / "published")
    (tmp_path / "good.csv").write_bytes(build_csv_extract(order(1), order(2)))
    (tmp_path / "bad.csv").write_bytes(build_csv_extract(order(3, market="Moon")))

    def run_job(name: str) -> tuple:
        result = daily.run_daily(f"{tmp_path}/{name}.csv", warehouse, target)
        return result.succeeded, collect_sorted_rows(
            result.summary, "market", "total_order_items"
        )

    assert run_job("bad") == (False, [])
    with inject_failure(monkeypatch, target, "commit", at_call=5), pytest.raises(
        SimulatedCrash
    ):
        run_job("good")
    assert run_job("good") == (True, [("Europe", 2)])
    assert run_job("bad") == (False, [("Europe", 2)])
    assert {path.name for path in (tmp_path / "warehouse/reports").iterdir()} == {
        "validation",
        "model_tests",
        "layer_reconciliation",
        "kpi_reconciliation",
        "publication",
    }


def test_exported_dataset_can_be_read_without_the_warehouse(spark, tmp_path):
    features_df = MARTS[FEATURE_MART].from_bronze(
        orders(spark, order(1), order(2, sales_per_customer=1 / 3))
    )
    exports.export_ml_dataset(features_df, str(tmp_path))
    assert collect_sorted_rows(
        exports.read_ml_dataset(spark, f"{tmp_path}/{FEATURE_MART}")
    ) == collect_sorted_rows(features_df)


def make_order_in_month(month: int | None, item_id: int, **overrides) -> dict:
    return order(
        item_id, order_date_dateorders=month and f"{month}/1/2022 0:00", **overrides
    )


@pytest.fixture
def summarised(spark, warehouse) -> Warehouse:
    rows = [
        make_order_in_month(1, 1),
        make_order_in_month(1, 1),
        make_order_in_month(2, 2),
        make_order_in_month(None, 3),
        make_order_in_month(4, 4, order_customer_id=20, customer_id=None),
        make_order_in_month(5, 5, order_customer_id=30, customer_id=None),
        make_order_in_month(6, 6, order_customer_id=30, customer_id=30),
    ]
    warehouse.replace_table(BRONZE, ORDERS_RAW, orders(spark, *rows))
    incremental.rebuild_summary(warehouse)
    return warehouse


@pytest.fixture
def corrections(spark):
    """Return updates that move two items to another month, add customer 20's record and remove customer 30's."""
    return create_updates_df(
        spark,
        (1, 1, make_order_in_month(3, 2)),
        (2, 1, make_order_in_month(3, 3, order_customer_id=20, customer_id=20)),
        (3, 1, make_order_in_month(6, 6, order_customer_id=30, customer_id=None)),
    )


def list_summary_files(warehouse: Warehouse, month: str = "*") -> set[Path]:
    return set(
        Path(warehouse.location.removeprefix("file:")).glob(
            f"gold/{EXECUTIVE_MART}/*/*={month}/*.parquet"
        )
    )


def test_refresh_rewrites_only_affected_month_partitions(summarised, corrections):
    january_files = list_summary_files(summarised, "2022-01")
    summary_df = incremental.merge_and_refresh(summarised, corrections)
    assert collect_sorted_rows(
        summary_df, "order_year_month", "total_order_items", "total_customers"
    ) == [
        ("2022-01", 1, 1),
        ("2022-03", 2, 2),
        ("2022-04", 1, 1),
        ("2022-05", 1, 0),
        ("2022-06", 1, 0),
    ]
    assert january_files and list_summary_files(summarised, "2022-01") == january_files

    files = list_summary_files(summarised)
    incremental.merge_and_refresh(summarised, corrections)
    assert list_summary_files(summarised) == files


def assert_summary_up_to_date(summary_df, warehouse) -> None:
    assert_same_rows(
        summary_df,
        MARTS[EXECUTIVE_MART].from_bronze(warehouse.table(BRONZE, ORDERS_RAW)),
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_next_merge_completes_interrupted_refresh(
    spark, summarised, corrections, monkeypatch, commit
):
    with inject_failure(monkeypatch, Warehouse, "commit", commit), pytest.raises(
        SimulatedCrash
    ):
        incremental.merge_and_refresh(summarised, corrections)
    assert_summary_up_to_date(
        incremental.merge_and_refresh(
            summarised, create_updates_df(spark, (9, 1, make_order_in_month(9, 9)))
        ),
        summarised,
    )


def test_refresh_detects_external_upsert(spark, summarised):
    batch_df = create_updates_df(
        spark, (1, 1, make_order_in_month(2, 2, sales_per_customer=500.0))
    )
    merge.upsert(summarised, batch_df)
    summary_df = incremental.merge_and_refresh(summarised, batch_df)
    assert collect_sorted_rows(
        summary_df.filter("order_year_month = '2022-02'"), "total_sales"
    ) == [(500.0,)]
    assert_summary_up_to_date(summary_df, summarised)


def test_upsert_rewrites_only_old_and_new_month_partitions(spark, summarised):
    partitions_before = summarised.partitions(BRONZE, ORDERS_RAW)
    merged_df = merge.upsert(
        summarised, create_updates_df(spark, (5, 50, make_order_in_month(4, 3)))
    )
    partitions_after = summarised.partitions(BRONZE, ORDERS_RAW)
    assert {
        month
        for month in partitions_before
        if partitions_after.get(month) != partitions_before[month]
    } == {None, "2022-04"}
    assert collect_sorted_rows(
        merged_df.filter("action != 'kept'"), "order_item_id", "action"
    ) == [(3, "updated")]
    assert merged_df.count() == 6

    merge.upsert(
        summarised, create_updates_df(spark, (6, 40, make_order_in_month(1, 3)))
    )
    assert summarised.partitions(BRONZE, ORDERS_RAW) == partitions_after


SOURCE_HEADERS = {
    "order_date_dateorders": "order date (DateOrders)",
    "days_for_shipping_real": "Days for shipping (real)",
}


def test_recovery_from_files_with_source_headers_succeeds_after_crash(
    warehouse, tmp_path, monkeypatch
):
    content = build_csv_extract(
        order(1), order(1), order(None), order(2, order_item_quantity="two")
    )
    for name, source_header in SOURCE_HEADERS.items():
        content = content.replace(
            name.replace("_", " ").title().encode(), source_header.encode()
        )
    (tmp_path / "raw.csv").write_bytes(content)
    with inject_failure(monkeypatch, Warehouse, "commit", at_call=2), pytest.raises(
        SimulatedCrash
    ):
        recovery.recover(f"{tmp_path}/raw.csv", warehouse)
    assert set(
        collect_sorted_rows(
            recovery.recover(f"{tmp_path}/raw.csv", warehouse), "status"
        )
    ) == {("OK",)}
    fact_rows = collect_sorted_rows(
        read_model(warehouse, FACT_TABLE),
        "order_item_id",
        "order_date_key",
        "delivery_delay_days",
    )
    assert fact_rows == [(None, 20220307, 1), (1, 20220307, 1), (1, 20220307, 1)]


def test_table_with_source_headers_is_normalized_and_staged(spark, warehouse):
    warehouse.replace_table(
        BRONZE, ORDERS_RAW, orders(spark, order(1)).withColumnsRenamed(SOURCE_HEADERS)
    )
    repair.normalize_columns(warehouse, [ORDERS_RAW])
    build.build_silver(warehouse, ["stg_orders"])
    assert collect_sorted_rows(
        read_model(warehouse, "stg_orders"), "order_year_month", "delivery_delay_days"
    ) == [("2022-03", 1)]
