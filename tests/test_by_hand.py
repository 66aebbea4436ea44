"""Test models, dashboard panels and encodings on a few synthetic rows against hand-computed results."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from quaymart.dashboard import queries as dashboard
from quaymart.functions import display
from quaymart.sources.schemas import TABLE_SCHEMAS
from quaymart.sources.tables import create_local_dataframe, table_path
from quaymart.warehouse import queries as warehouse
from quaymart.warehouse import silver
from tests.comparison import collect_sorted_rows
from tests.samples import order, orders

ON_TIME_FIELDS = {
    "late_delivery_risk": 0,
    "delivery_status": "Shipping on time",
    "days_for_shipping_real": 2,
}
APRIL_DATE_FIELDS = {
    "order_date_dateorders": "4/3/2022 0:00",
    "shipping_date_dateorders": None,
}
NULL_AMOUNT_FIELDS = {
    "sales_per_customer": None,
    "order_profit_per_order": None,
    "days_for_shipping_real": None,
}

ROWS = [
    # March in Europe: two orders from one customer, with three late items out of five.
    order(1, category_name="Camping"),
    order(2, category_name="Renamed", customer_segment="Corporate"),
    order(3, order_id=2, market=" Europe "),
    order(4, order_id=2, **ON_TIME_FIELDS),
    order(4, order_id=2, **ON_TIME_FIELDS),
    # April in USCA: a negative-profit order with no matching customer record.
    order(
        5,
        order_id=3,
        market="USCA",
        shipping_mode="Same Day",
        order_customer_id=99,
        customer_id=None,
    )
    | {
        "product_card_id": 200,
        "product_name": "Stove",
        "sales_per_customer": 100.0,
        "order_profit_per_order": -4200.0,
    }
    | ON_TIME_FIELDS
    | APRIL_DATE_FIELDS,
    # No valid date, market or amounts; blank and null markets are grouped together.
    order(
        6,
        order_id=None,
        market="",
        order_date_dateorders="soon",
        shipping_mode=None,
        **NULL_AMOUNT_FIELDS,
    ),
    order(
        7,
        order_id=None,
        market=None,
        order_date_dateorders=None,
        shipping_mode=None,
        **NULL_AMOUNT_FIELDS,
    ),
]

FILTERS = [
    (1, None, None, None, None, None),
    (2, date(2022, 3, 15), date(2022, 9, 15), None, None, None),
    (3, date(2022, 1, 1), None, "europe", "Same Day", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by_hand"))
    orders(spark, *ROWS).write.parquet(table_path(path, "orders_raw"))
    create_local_dataframe(
        spark, FILTERS, TABLE_SCHEMAS["dashboard_filters"]
    ).write.parquet(table_path(path, "dashboard_filters"))
    return path


def test_dimensions(spark, folder):
    assert collect_sorted_rows(
        warehouse.dim_date(spark, folder),
        "date_key",
        "quarter",
        "day_of_week",
        "month_name",
    ) == [
        (20220307, 1, 1, "March"),
        (20220310, 1, 4, "March"),
        (20220403, 2, 0, "April"),
    ]
    assert collect_sorted_rows(
        warehouse.dim_location(spark, folder), "location_key", "market"
    ) == [
        (1, "Europe"),
        (2, "USCA"),
        (3, None),
    ]
    assert collect_sorted_rows(
        warehouse.dim_shipping(spark, folder),
        "shipping_key",
        "shipping_mode",
        "delivery_status",
    ) == [
        (1, "Same Day", "Shipping on time"),
        (2, "Second Class", "Late delivery"),
        (3, "Second Class", "Shipping on time"),
        (4, None, "Late delivery"),
    ]
    assert collect_sorted_rows(
        warehouse.dim_customer(spark, folder), "customer_key", "customer_segment"
    ) == [(10, "Consumer")]
    assert collect_sorted_rows(
        warehouse.dim_product(spark, folder), "product_key", "category_name"
    ) == [
        (100, "Camping"),
        (200, None),
    ]


def test_executive_summary_handles_risk_threshold_and_null_group(spark, folder):
    assert collect_sorted_rows(warehouse.mart_executive_summary(spark, folder)) == [
        (
            None,
            None,
            0,
            2,
            1,
            None,
            None,
            None,
            1.0,
            None,
            None,
            "High delivery risk",
            "No sales",
        ),
        (
            "2022-03",
            "Europe",
            2,
            5,
            1,
            100.0,
            25.0,
            75.0,
            0.6,
            2.6,
            0.6,
            "High delivery risk",
            "Normal",
        ),
        (
            "2022-04",
            "USCA",
            1,
            1,
            0,
            100.0,
            -4200.0,
            4300.0,
            0.0,
            2.0,
            0.0,
            "Low delivery risk",
            "Negative profit",
        ),
    ]


def test_supply_chain_kpis(spark, folder):
    assert collect_sorted_rows(warehouse.mart_supply_chain_kpi(spark, folder)) == [
        (3, 8, 1, 2, 200.0, -4175.0, 4375.0, -20.875, 5, 0.625, 2.5, 2.0, 0.5)
    ]


def test_panel_rates_are_unweighted_and_ties_are_broken_by_name(spark, folder):
    assert collect_sorted_rows(
        dashboard.mode_sla(spark, folder),
        "position",
        "shipping_mode",
        "late_rate",
        "sla_status",
    ) == [
        (1, "Second Class", 0.5, "Ổn định"),
        (2, "Same Day", 0.0, "Ổn định"),
    ]
    assert collect_sorted_rows(
        dashboard.top_products(spark, folder), "position", "product_name", "total_sales"
    ) == [
        (1, "Stove", 100.0),
        (2, 'Tent, 2" poles', 100.0),
    ]


def test_display_tables(spark, folder):
    rows = collect_sorted_rows(dashboard.display_tables(spark, folder))
    april_metrics = (1, 0, "$100", "$-4,200", "-4200.0%", "0.0%", None, None, "+0.00d")
    assert [row[1:] for row in rows if row[0] == 2] == [
        ("dash_market_summary", "USCA", *april_metrics, "Tốt"),
        (
            "dash_mode_sla",
            "Same Day",
            1,
            None,
            None,
            None,
            None,
            "0.0%",
            "2.00",
            "2.00",
            "+0.00d",
            "Ổn định",
        ),
        ("dash_monthly_scorecard", "2022-04", *april_metrics, "Ổn định"),
    ]
    assert [(row[2], row[-1]) for row in rows if row[0] != 2] == [
        ("Europe", "Cao"),
        ("USCA", "Tốt"),
        ("Same Day", "Ổn định"),
        ("Second Class", "Ổn định"),
        ("2022-03", "Rủi ro"),
        ("2022-04", "Ổn định"),
    ]


def test_briefing_and_badges(spark, folder):
    unfiltered_row, april_row, no_match_row = collect_sorted_rows(
        dashboard.assistant_briefing(spark, folder)
    )
    assert unfiltered_row[:-1] == (
        1,
        "Tất cả",
        None,
        "Tất cả",
        "Tất cả",
        "$200",
        "3",
        "-2087.5%",
        "53.3%",
        "+0.30 ngày",
        "75.0% (3/4 đơn có rủi ro)",
        'Stove ($100); Tent, 2" poles ($100)',
        "Camping (doanh thu $100, qty 7)",
    )
    assert april_row[2] == "2022-03-15 → 2022-09-15" and april_row[11:13] == (
        "Stove ($100)",
        None,
    )
    assert no_match_row[1:4] == ("europe", None, "Same Day") and no_match_row[
        10:12
    ] == ("0.0% (0/0 đơn có rủi ro)", None)
    assert all(
        text in row[-1]
        for row in (unfiltered_row, april_row, no_match_row)
        for text in row[1:]
        if text
    )
    badges = collect_sorted_rows(dashboard.kpi_badges(spark, folder))
    assert badges[0] == (1, "$200", "3", "-2087.5%", "53.3%", "TB", "+0.3d", "25.0%")


@pytest.mark.parametrize(
    ("show", "expected"),
    [
        (
            display.variance,
            {
                0.565: "+0.56d",
                0.575: "+0.58d",
                -1e-12: "+0.00d",
                -0.001: "-0.00d",
                None: None,
            },
        ),
        (display.format_dollars, {2.5: "$2", 1234567.5: "$1,234,568", -0.3: "$-0"}),
        (
            display.format_percent,
            {0.5125: "51.2%", 0.51250000001: "51.2%", 12.5: "1250.0%"},
        ),
        (
            display.format_compact_dollars,
            {999.9999999999: "$1.0K", 1_225_000.0: "$1.22M", 4.5e12: "$4500000.00M"},
        ),
    ],
)
def test_formatters_round_to_nine_decimals_and_then_half_to_even(spark, show, expected):
    values_df = create_local_dataframe(
        spark, [(value,) for value in expected], "value double"
    )
    assert dict(values_df.select("value", show(col("value"))).collect()) == expected


def test_staging_casts_loosely_typed_columns_to_schema_types(spark):
    typed_df = orders(
        spark, order(10, customer_segment="later"), order(9, order_id=2**53 + 1)
    )
    loosely_typed_df = typed_df.withColumns(
        {
            name: expr(f"' ' || {name} || ' '")
            for name in ("order_item_id", "order_id", "customer_id", "sales")
        }
        | {
            "order_item_quantity": lit(3.7),
            "order_date_dateorders": lit("2022-03-01T05:00:00+07:00"),
        }
    )
    enriched_df = silver.int_order_enriched(loosely_typed_df)
    assert enriched_df.dtypes == silver.int_order_enriched(typed_df).dtypes
    (row,) = enriched_df.filter("order_item_id = 9").toArrow().to_pylist()
    assert (row["order_id"], row["order_item_quantity"], row["customer_segment"]) == (
        2**53 + 1,
        4,
        "Consumer",
    )
    assert (row["order_date"], row["order_year_month"]) == (
        datetime(2022, 2, 28, 22, tzinfo=UTC),
        "2022-02",
    )
    with pytest.raises(
        PySparkException, match="order_id holds a value that is no bigint: many"
    ):
        silver.stg_orders(typed_df.withColumn("order_id", lit("many"))).collect()
