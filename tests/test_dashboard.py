import re
import unicodedata
from datetime import date

import pyarrow.parquet as pq
import pytest

from quaymart.dashboard import executive, queries, replies, selections
from quaymart.dashboard.filters import Selection, filter_options
from quaymart.dashboard.refresh import refresh_panels
from quaymart.dashboard.replies import FOLLOWUP_MARKER
from quaymart.sources.catalog import GOLD
from quaymart.sources.tables import create_local_dataframe
from quaymart.warehouse.marts import DELIVERY_MART, KPI_MART, MARTS, SALES_MART
from quaymart.warehouse.queries import compute_mart
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import run_reference_sql


def test_panels_refresh_from_marts_only_and_match_reference_sql(
    spark, warehouse, small_dir, tmp_path
):
    for name in MARTS:
        warehouse.replace_table(GOLD, name, compute_mart(spark, small_dir, name))
    output_dir = str(tmp_path / "panels")
    refresh_panels(warehouse, output_dir, Selection(market="Africa"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/dash_market_summary"), "market", "sales_share"
    ) == [("Africa", 1.0)]
    for panel, _, _ in refresh_panels(warehouse, output_dir).collect():
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{panel}"),
            run_reference_sql(small_dir, panel.removeprefix("dash_")),
        )


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Selection(), [1, 2, 3]),
        (Selection(date(2022, 1, 15), date(2022, 3, 1)), [2, 3]),
        (Selection(date_from=date(2022, 3, 1)), [1, 2, 3]),
        (Selection(date(2022, 3, 1), date(2022, 1, 1)), []),
        (Selection(market="USCA", customer_segment="no column here"), [1]),
    ],
)
def test_selection_filters_rows(spark, selection, kept):
    rows = [
        (1, "2022-01", "USCA"),
        (2, "2022-02", "usca"),
        (3, "2022-03", None),
        (4, None, "USCA"),
    ]
    mart_df = create_local_dataframe(
        spark, rows, "n int, order_year_month string, market string"
    )
    assert [n for (n,) in collect_sorted_rows(selection.keep(mart_df), "n")] == kept


def test_panels_handle_empty_marts(spark):
    cards = dict(
        collect_sorted_rows(
            executive.kpi_cards(MARTS[KPI_MART].empty(spark)), "metric", "display"
        )
    )
    assert (
        cards["total_orders"] == "0"
        and cards["total_sales"] == cards["late_delivery_rate"] == "N/A"
    )
    options_df = filter_options(
        MARTS[DELIVERY_MART].empty(spark), MARTS[SALES_MART].empty(spark)
    )
    assert collect_sorted_rows(options_df) == [
        ("date_from", 1, None),
        ("date_to", 1, None),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir):
    exact_counts = {
        row["filter_id"]: row
        for row in run_reference_sql(medium_dir, "exact_distinct_counts").to_pylist()
    }
    estimates = queries.approx_distinct_counts(spark, medium_dir).collect()
    assert len(estimates) == len(exact_counts)
    for filter_id, item_count, order_count, customer_count in estimates:
        assert item_count == exact_counts[filter_id]["item_count"]
        assert [order_count, customer_count] == pytest.approx(
            [exact_counts[filter_id][column] for column in ("orders", "customers")],
            rel=0.03,
        )


def split_reply_reference(reply: str | None) -> tuple[str | None, list[str]]:
    marker_offsets = (
        i
        for i in range(len(reply or ""))
        if reply[i : i + len(FOLLOWUP_MARKER)].lower() == FOLLOWUP_MARKER.lower()
    )
    if (start := next(marker_offsets, None)) is None:
        return reply, []
    followup_text = re.sub(
        r"(-|\d+\.)\s", "\n", reply[start + len(FOLLOWUP_MARKER) :].strip()
    )
    segments = [
        segment.strip()
        for segment in followup_text.replace(";", "\n").replace("•", "\n").split("\n")
    ]
    return (
        reply[:start].rstrip(),
        [segment.strip("'\"") for segment in segments if len(segment) >= 11][:3],
    )


def test_split_followups_matches_python_reference(spark, medium_dir):
    # These replies are synthetic test data.
    texts = [
        None,
        "",
        "no marker \n",
        FOLLOWUP_MARKER,
        unicodedata.normalize(
            "NFD", f"answer {FOLLOWUP_MARKER} a long enough question"
        ),
        f"answer\N{NO-BREAK SPACE}\r\n{FOLLOWUP_MARKER.upper()}\r\n1. '\"first question\"'\r\n22.\tten chars!;eleven char",
        f"{FOLLOWUP_MARKER} well-known 3.5 stays whole • {'📦' * 10} - {'📦' * 11} {FOLLOWUP_MARKER} 4. ends with a dash - ",
        f"{FOLLOWUP_MARKER} {'7' * 50_000} and {' ' * 50_000} at the very end",
    ]
    texts += pq.read_table(f"{medium_dir}/chat_replies.parquet")[
        "reply_text"
    ].to_pylist()
    result_df = replies.split_followups(
        create_local_dataframe(
            spark, enumerate(texts), "reply_id bigint, reply_text string"
        )
    )
    expected = [
        (reply_id, *split_reply_reference(text))
        for reply_id, text in enumerate(texts)
        if reply_id != 7
    ]
    assert collect_sorted_rows(result_df.filter("reply_id != 7")) == expected
    assert result_df.filter("reply_id = 7").first().followups == [
        texts[7].removeprefix(f"{FOLLOWUP_MARKER} ")
    ]


def test_kpi_badge_formatting(spark):
    kpis_df = create_local_dataframe(
        spark,
        [
            (1, 2.5e6, 12345, 0.12, 0.56, 0.57, 0.6),
            (2, 0.0, 0, 0.0, 0.0, 0.0, 0.0),
            (3, 9.0, 1, 0.0, 0.55, None, 1.0),
        ],
        """filter_id int, total_sales double, total_orders bigint, profit_margin double,
           late_delivery_rate double, avg_shipping_variance double, ml_risk_rate double""",
    )
    assert collect_sorted_rows(selections.kpi_badges(kpis_df)) == [
        (1, "$2.50M", "12,345", "12.0%", "56.0%", "Cao", "+0.6d", "40.0%"),
        (2, "$0", "0", "0.0%", "0.0%", "Tốt", "0.0d", "100.0%"),
        (3, "$9", "1", "0.0%", "55.0%", "TB", "N/A", "0.0%"),
    ]
