import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from quaymart.ml import queries
from quaymart.ml.split import split_by_order, stratified_split
from quaymart.warehouse.marts import FEATURE_MART, MARTS
from quaymart.warehouse.queries import compute_mart
from tests.comparison import collect_sorted_rows
from tests.samples import run_reference_sql, orders

MIN_AUC = 0.78


def compute_auc(predictions: pd.DataFrame) -> float:
    is_late = predictions["target"] == 1
    return (
        predictions["probability"].rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()


@pytest.mark.parametrize(
    ("punctual", "late"), [(0, 1), (7, 33), (1900, 101), (400_000, 3)]
)
def test_stratified_split_preserves_ratios_per_class(spark, punctual, late):
    items_df = spark.range(punctual + late).selectExpr(
        "id AS order_item_id", f"int(id >= {punctual}) AS target"
    )
    split = stratified_split(items_df)
    sizes = Counter(
        {
            (split_name, target): n
            for split_name, target, n in split.items.groupBy("split", "target")
            .count()
            .collect()
        }
    )
    assert sizes == Counter(split.sizes)
    for target, class_size in enumerate((punctual, late)):
        for split_name, fraction in {
            "train": 0.70,
            "validation": 0.15,
            "test": 0.15,
        }.items():
            assert abs(sizes[split_name, target] - fraction * class_size) <= max(
                2, class_size / 1000
            )


def test_stratified_split_depends_on_seed_not_row_order(spark):
    items_df = spark.range(4000).selectExpr(
        "id AS order_item_id", "int(id % 2) AS target"
    )
    split_df = stratified_split(items_df).items
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        stratified_split(items_df.orderBy(desc("order_item_id")).repartition(5)).items
    )
    assert collect_sorted_rows(split_df) != collect_sorted_rows(
        stratified_split(items_df, seed=1).items
    )
    assert all(
        abs(mean - 2000) < 150
        for _, mean in split_df.groupBy("split").avg("order_item_id").collect()
    )


def test_split_by_order_keeps_items_together_and_preserves_ratios_per_class(
    spark, either_size
):
    order_id_expr = (
        "CASE WHEN id < 1000 THEN 2950 WHEN id < 2900 THEN id div 2 END AS order_id"
    )
    items_df = spark.range(3000).selectExpr(
        "id AS order_item_id", order_id_expr, "int(id % 8 = 0) AS target"
    )
    item_split, order_split = split_by_order(items_df)
    split_pdf = item_split.items.toPandas()
    by_order = split_pdf.groupby(
        split_pdf["order_id"].fillna(-split_pdf["order_item_id"])
    )
    assert (
        len(split_pdf) == sum(item_split.sizes.values()) == 3000
        and (by_order["split"].nunique() == 1).all()
    )
    assert (
        Counter(zip(by_order["split"].first(), by_order["target"].max(), strict=True))
        == order_split.sizes
    )
    for target, class_size in by_order["target"].max().value_counts().items():
        assert abs(order_split.sizes["train", target] - 0.7 * class_size) <= 2
    assert collect_sorted_rows(
        split_by_order(items_df.repartition(3))[0].items
    ) == collect_sorted_rows(item_split.items)


@pytest.mark.parametrize(
    "query", [queries.split_labelled_items, queries.split_whole_orders]
)
def test_split_queries_report_sizes_and_class_proportions(
    spark, untidy_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(queries, "run_folder", lambda *_: str(tmp_path))
    split_pdf = query(spark, untidy_dir).toPandas()
    report = json.loads((tmp_path / "split.json").read_text())
    assert split_pdf["order_item_id"].is_unique and list(split_pdf.columns[-2:]) == [
        "target",
        "split",
    ]
    for split_name, group_pdf in split_pdf.groupby("split"):
        assert report[split_name]["items"] == len(group_pdf)
        assert report[split_name]["class_shares"][1] == pytest.approx(
            group_pdf["target"].mean()
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    mart_pdf = run_reference_sql(medium_dir, FEATURE_MART).to_pandas()
    estimates = queries.approx_feature_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 60
    for feature, percentile, count, estimate in estimates:
        values = mart_pdf[feature].dropna()
        fraction = percentile / 100
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (fraction + 0.001) * count + 1
        assert (values <= estimate).sum() >= (fraction - 0.001) * count - 1
