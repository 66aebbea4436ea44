import csv
import random

import pytest
from pyspark.sql.functions import col, expr

from quaymart.functions import csv_fields, dates, display, headers, text
from quaymart.functions.measures import Bands
from quaymart.sources.tables import create_local_dataframe


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    return dict(
        create_local_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
        .select("x", expression)
        .collect()
    )


def test_parse_time_accepts_only_us_and_iso_formats(spark):
    valid_cases = {
        "3/7/2022 9:05": "2022-03-07 09:05:00",
        " 03/07/2022 09:5:7 ": "2022-03-07 09:05:07",
        "2/29/2024 23:59:59": "2024-02-29 23:59:59",
        "2022-03-07": "2022-03-07 00:00:00",
        "2022-03-07 09:05": "2022-03-07 09:05:00",
        "2022-03-07T09:05:01.25": "2022-03-07 09:05:01.25",
        "2022-03-01T00:30:00+02:00": "2022-02-28 22:30:00",
        "2022-03-07T09:05-0130": "2022-03-07 10:35:00",
        "2022-03-07 09:05:00Z": "2022-03-07 09:05:00",
    }
    invalid_inputs = [
        None,
        "",
        "unknown",
        "2023-06",
        "2023",
        "now",
        "epoch",
        "9:05",
        "3/7/2022",
        "3/7/22 9:05",
        "2/30/2022 9:05",
        "13/1/2022 9:05",
        "3/7/2022 25:00",
        "3/7/2022 9:05\t",
        "3/7/2022 9:05\n",
        "0000-00-00 00:00:00",
        "2023-02-29",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(spark, expr(f"string({dates.parse_time('x')})"), expected)
        == expected
    )


def test_date_key_before_unix_epoch(spark):
    date_key = expr(dates.date_key(dates.utc_day(dates.parse_time("x"))))
    assert evaluate_expression(spark, date_key, ["12/31/1969 23:59"]) == {
        "12/31/1969 23:59": 19691231
    }


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(3)
    lines = {
        "".join(rng.choices('a é,,""\x85', k=rng.randint(1, 9))) for _ in range(3000)
    }
    lines.add('"' + 'long ""text"", ' * 5000 + '",1')
    assert evaluate_expression(spark, expr(csv_fields.split_fields("x")), lines) == {
        line: next(csv.reader([line])) for line in lines
    }


@pytest.mark.parametrize(
    ("data_type", "numbers", "others"),
    [
        ("int", {"7": 7, "-7": -7, "+7": 7}, ["7.5", "two", "3000000000", "1e3", " "]),
        ("bigint", {"3000000000": 3_000_000_000}, ["7.0", "9" * 20]),
        (
            "double",
            {"7": 7.0, "-.5": -0.5, "1e3": 1000.0},
            ["NaN", "Infinity", "1e999", "7d", "0x1p3", "9.9 EUR"],
        ),
    ],
)
def test_cast_field_accepts_only_valid_numbers_for_type(
    spark, data_type, numbers, others
):
    expected = numbers | dict.fromkeys(others)
    assert (
        evaluate_expression(
            spark, expr(csv_fields.cast_field("x", data_type)), expected
        )
        == expected
    )


def test_header_normalization():
    header = [
        " Order Id ",
        "Shipping / Mode",
        "A.b-c",
        "Days (Real)",
        "AÑO",
        "Note",
        "NOTE",
        "Note-2",
        "note",
    ]
    assert headers.normalize_names(header)[:4] == [
        "order_id",
        "shipping_/_mode",
        "a.b-c",
        "days_(real)",
    ]
    assert headers.normalize_unique_names(header) == [
        "order_id",
        "shipping_mode",
        "a_b_c",
        "days_(real)",
        "año",
        "note",
        "note_2",
        "note_2_2",
        "note_3",
    ]


def test_strip_matches_python_strip(spark):
    texts = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(0x3100)
    ] + [" " * 100_000 + "x" + " " * 100_000 + "y"]
    assert evaluate_expression(spark, text.strip(col("x")), texts) == {
        value: value.strip() for value in texts
    }


def test_currency_and_percent_formatting(spark):
    amounts = {
        1_234_000.0: "$1.23M",
        1e6: "$1.00M",
        12_340.0: "$12.3K",
        999.4: "$999",
        -4200.0: "$-4,200",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, display.format_compact_dollars(col("x")), amounts, "double"
        )
        == amounts
    )
    assert evaluate_expression(
        spark, display.format_percent(col("x")), [0.512, 0.5], "double"
    ) == {0.512: "51.2%", 0.5: "50.0%"}


@pytest.mark.parametrize(("inclusive", "at_limit"), [(True, "high"), (False, "medium")])
def test_band_labels_at_boundaries(spark, inclusive, at_limit):
    label = Bands({0.6: "high", 0.4: "medium"}, "low", inclusive).label(col("x"))
    expected = {0.7: "high", 0.6: at_limit, 0.5: "medium", 0.1: "low", None: "low"}
    assert evaluate_expression(spark, label, expected, "double") == expected
