import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id

from quaymart.operators import joins, ordering, sizing
from quaymart.operators.concurrency import map_concurrently
from quaymart.sources.tables import create_local_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("busy_keys", [2, 10_000])
def test_lookup_matches_left_join(spark, either_size, monkeypatch, busy_keys):
    monkeypatch.setattr(joins, "BUSY_KEYS", busy_keys)
    keys = [1] * 40 + [99] * 30 + [None] * 20 + list(range(12))
    fact_df = create_local_dataframe(
        spark, enumerate(keys), "order_item_id bigint, key int"
    )
    dim_df = create_local_dataframe(
        spark,
        [(None, "no key"), (2, None), (1, "one"), (3, "three")],
        "key int, name string",
    )
    expected_df = fact_df.join(dim_df, "key", "left").select(
        "order_item_id", "key", "name"
    )
    assert_same_rows(joins.lookup(fact_df, dim_df, "key"), expected_df)


def test_lookup_on_composite_key_is_null_safe(spark, either_size):
    rows = [(1, None, None), (2, "x", None), (3, "x", -0.0), (4, "", None)]
    fact_df = create_local_dataframe(
        spark, rows, "order_item_id bigint, a string, b double"
    )
    dim_df = create_local_dataframe(
        spark,
        [(None, None, 7), ("x", None, 8), ("x", 0.0, 9)],
        "a string, b double, found int",
    )
    result_df = joins.lookup(fact_df, dim_df, ["a", "b"])
    assert collect_sorted_rows(result_df, "order_item_id", "found") == [
        (1, 7),
        (2, 8),
        (3, 9),
        (4, None),
    ]


def test_lookup_balances_skewed_key_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_KEYS", 10)
    fact_df = spark.range(9000).selectExpr(
        "id AS order_item_id", "if(id % 3 = 0, 7, id) AS key"
    )
    dim_df = spark.range(9000).selectExpr("id AS key", "-id AS found")
    partition_sizes = [
        n
        for _, n in joins.lookup(fact_df, dim_df, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.25 * min(
        partition_sizes
    )


def test_running_totals_across_range_partitions(spark, either_size):
    rng = random.Random(5)
    groups = ["busy"] * 300 + [None] * 60 + [f"g{i}" for i in range(30)] * 2
    rows = [
        (group, position, rng.randint(0, 9)) for position, group in enumerate(groups)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "team string, place int, n int"
    )
    result_df = ordering.with_running_totals(df, ["team"], [desc("place")], ["n"])

    expected = set()
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(n for _, _, n in group_rows))
        expected |= {
            (*row, total, totals[-1])
            for row, total in zip(group_rows, totals, strict=True)
        }
    assert set(collect_sorted_rows(result_df)) == expected and result_df.count() == len(
        rows
    )


def test_row_numbers_are_consecutive_in_code_point_order(spark, either_size):
    texts = [
        "b",
        "B",
        "é",
        "\N{PACKAGE}",
        "\N{FULLWIDTH TILDE}",
        "",
        "a\t",
        *map(str, range(50)),
    ]
    df = create_local_dataframe(
        spark, [(text,) for text in [None, *texts]], "text string"
    )
    result_df = ordering.with_row_number(df, [asc_nulls_last("text")], "number")
    assert collect_sorted_rows(result_df) == list(
        enumerate([*sorted(texts), None], start=1)
    )


SAMPLES = {
    "one": [3.0],
    "two": [1.0, 2.0],
    "equal": [5.0] * 9,
    "ties": [1.0] * 700 + [2.0, 2.5] + [4.0] * 301,
    "spread": np.random.default_rng(0).normal(size=1500).tolist(),
}


@pytest.fixture
def values(spark):
    rows = [
        (name, value) for name, sample in SAMPLES.items() for value in [*sample, None]
    ]
    return create_local_dataframe(
        spark, [*rows, ("nothing", None)], "name string, value double"
    )


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(sizing.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(sizing.TooManyRowsError):
        sizing.collect_at_most(spark.range(4), 3, "rows")


def test_ensure_size_stats_makes_small_result_broadcastable(spark):
    small_df = spark.range(5_000_000).selectExpr("id % 3 AS rest").distinct()
    assert not sizing.is_broadcastable(small_df)
    assert sizing.is_broadcastable(sizing.ensure_size_stats(small_df))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_temporary_materializer_deletes_files_on_exit(spark):
    with sizing.temporary_materializer(spark) as materialize:
        materialized_df = materialize(spark.range(3))
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert materialized_df.count() == 3 and file.exists()
    assert not file.parent.parent.exists()
