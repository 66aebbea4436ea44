"""Tests for the physical plan properties that jobs need in order to scale to very large tables."""

import re
from datetime import date

import pytest

from quaymart.dashboard import queries as dashboard
from quaymart.dashboard.filters import Selection, join_filter_choices
from quaymart.operators import joins
from quaymart.plans import build
from quaymart.plans.queries import create_bronze_warehouse
from quaymart.session import session_setting
from quaymart.sources.tables import read_table
from quaymart.warehouse import queries as warehouse
from quaymart.warehouse import star
from quaymart.warehouse.marts import DELIVERY_MART
from quaymart.warehouse.models import read_model


def get_physical_plan(df) -> str:
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "5000"):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        warehouse.int_delivery_metrics,
        dashboard.insight_summary,
        dashboard.approx_distinct_counts,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(
    spark, small_dir, as_if_large, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_physical_plan(query(spark, small_dir)),
    )


def test_panel_prunes_columns_and_parses_each_date_once(spark, small_dir):
    panel_df = dashboard.market_sales_trend(spark, small_dir)
    assert get_scanned_columns(panel_df) == {
        "order_date_dateorders",
        "market",
        "sales_per_customer",
    }
    assert get_physical_plan(panel_df).count("try_cast(CASE WHEN RLIKE") == 1


def test_market_filter_is_applied_before_first_shuffle(spark, small_dir):
    selection = Selection(date(2022, 1, 1), date(2022, 6, 1), market="Africa")
    filtered_df = selection.keep(
        warehouse.compute_mart(spark, small_dir, DELIVERY_MART), is_stored=False
    )
    assert "Africa" in get_physical_plan(filtered_df).split("Exchange")[-1]


def test_date_filter_is_pushed_down_to_stored_mart_scan(spark, small_dir):
    mart_df = warehouse.mart_executive_summary(spark, small_dir)
    plan = get_physical_plan(
        Selection(date(2022, 1, 15), date(2022, 6, 1)).keep(mart_df)
    )
    assert (
        "GreaterThan(order_year_month,2022-01), LessThanOrEqual(order_year_month,2022-06)"
        in plan
    )


@pytest.mark.parametrize(("busy_keys", "shuffle_joins"), [(2, 3), (10_000, 0)])
def test_chained_lookups_scan_fact_table_once(
    spark, as_if_large, monkeypatch, busy_keys, shuffle_joins
):
    monkeypatch.setattr(joins, "BUSY_KEYS", busy_keys)
    facts_df = spark.range(123).selectExpr(
        "id AS order_item_id", "id % 5 AS a", "id % 7 AS b", "id % 9 AS c"
    )
    for key in "abc":
        facts_df = joins.lookup(
            facts_df,
            spark.range(9).selectExpr(f"id AS {key}", f"-id AS found_{key}"),
            key,
        )
    assert (
        get_physical_plan(facts_df).count("Range (0, 123") == 1
        and get_physical_plan(facts_df).count("SortMergeJoin") == shuffle_joins
    )


def test_selections_scan_bronze_once_per_mart_and_explode_only_requested_choices(
    spark, small_dir
):
    assert (
        get_physical_plan(dashboard.insight_summary(spark, small_dir)).count(
            "orders_raw.parquet"
        )
        == 4
    )
    items_df = read_table(spark, small_dir, "new_orders")
    plan = get_physical_plan(
        join_filter_choices(items_df, read_table(spark, small_dir, "dashboard_filters"))
    )
    assert plan.count("Generate") == 1 and "Join" not in plan


def test_stored_views_push_down_filters_and_eliminate_unused_joins(spark, small_dir):
    stored_warehouse = create_bronze_warehouse(spark, small_dir)
    build.build_silver(stored_warehouse)
    late_flags_df = (
        read_model(stored_warehouse, "int_delivery_metrics")
        .filter("order_id = 7")
        .select("is_late_delivery")
    )
    assert "Join" not in get_physical_plan(
        late_flags_df
    ) and "EqualTo(order_id,7)" in get_physical_plan(late_flags_df)
    assert get_scanned_columns(late_flags_df) == {"order_id", "late_delivery_risk"}


def test_large_dimension_row_numbering_is_partitioned_by_range(
    spark, small_dir, as_if_large
):
    windows = re.findall(
        r"Window \[.*",
        get_physical_plan(star.dim_location(warehouse.stg_orders(spark, small_dir))),
    )
    assert windows and all("_range" in window for window in windows)
