"""Entry points that run each step of the late-delivery model on the tables in a data directory.

Reports are written to a new directory under `spark.checkpoint.dir`; the CLI takes an output path instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaymart.ml import dataset, evaluation, scenarios
from quaymart.ml.features import add_engineered_features
from quaymart.ml.split import SETS, TEST, TRAIN, split_by_order, stratified_split
from quaymart.operators.concurrency import map_concurrently
from quaymart.operators.joins import lookup
from quaymart.operators.sizing import materialize
from quaymart.sources.catalog import ORDERS_RAW
from quaymart.sources.csv_files import save_numeric_report, save_report
from quaymart.sources.storage import run_folder, write_json
from quaymart.sources.tables import create_local_dataframe, read_table
from quaymart.warehouse.marts import FEATURE_MART, TARGET
from quaymart.warehouse.queries import compute_mart


def _compute_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_mart(spark, data_dir, FEATURE_MART)


def _materialize_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature mart for jobs that scan it more than once."""
    return materialize(_compute_feature_mart(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read IDs and labels directly from the raw orders, avoiding the feature mart's joins."""
    raw_orders = read_table(spark, data_dir, ORDERS_RAW)
    return raw_orders.selectExpr(
        "order_item_id", "order_id", f"late_delivery_risk AS {TARGET}"
    ).dropna(subset=TARGET)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_valid_scores(read_table(spark, data_dir, "risk_scores"))


def _read_models(
    spark: SparkSession, data_dir: str, family: str | None = None
) -> DataFrame:
    models = read_table(spark, data_dir, "saved_models")
    return models.filter(col("model_family") == family) if family else models


def _save_run_report(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    return save_report(
        rows, run_folder(rows.sparkSession, "reports"), name, partition_by
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the label."""
    return dataset.target_distribution(_read_labels(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each raw and engineered column."""
    return dataset.missing_values(_compute_feature_mart(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the numeric inputs."""
    return dataset.approximate_quantiles(_compute_feature_mart(spark, data_dir))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories in new orders that are absent from the training data."""
    return dataset.unseen_categories(
        read_table(spark, data_dir, "new_orders"),
        _compute_feature_mart(spark, data_dir),
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature mart with the 21 engineered features added."""
    return add_engineered_features(_compute_feature_mart(spark, data_dir))


def split_labelled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled items to stratified splits. Writes split sizes, class proportions and class weight as JSON."""
    labels = (
        _read_labels(spark, data_dir)
        .withColumnRenamed(TARGET, "target")
        .drop("order_id")
    )
    split = stratified_split(labels.filter("target IN (0, 1)").distinct())
    write_json(spark, f"{run_folder(spark, 'reports')}/split.json", split.report())
    return split.items


def split_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled items to splits, keeping all items of an order in the same split.

    Writes each split's order count, item count and class proportions as JSON.
    """
    labels = _read_labels(spark, data_dir).withColumnRenamed(TARGET, "target")
    item_split, order_split = split_by_order(
        labels.filter("target IN (0, 1)").distinct()
    )
    report = item_split.report()
    report |= {
        name: {"orders": order_split.size(name), **report[name]} for name in SETS
    }
    write_json(spark, f"{run_folder(spark, 'reports')}/split.json", report)
    return item_split.items


def baseline_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical order item used as the baseline for scenarios."""
    return scenarios.typical_order(_materialize_feature_mart(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged candidate at 81 thresholds."""
    return _save_run_report(
        evaluation.threshold_sweep(_read_scores(spark, data_dir)),
        "validation_thresholds",
        "candidate_id",
    )


def roc_auc_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per candidate and dataset."""
    return evaluation.roc_auc(_read_scores(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's full ROC curve on the test set."""
    return evaluation.roc_curve(_read_scores(spark, data_dir))


def select_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select four thresholds per candidate and return them with their validation metrics."""
    selected = evaluation.validation_metrics(_read_scores(spark, data_dir)).select(
        *evaluation.ModelSelection._fields,
        *evaluation.METRICS,
        "roc_auc",
        "is_practical",
    )
    return _save_run_report(selected, "validation_metrics")


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates by validation metrics and flag the selected model."""
    ranking = evaluation.rank_candidates(
        evaluation.validation_metrics(_read_scores(spark, data_dir))
    ).select(
        *evaluation.ModelSelection._fields,
        "accuracy",
        "f1_late",
        "roc_auc",
        "is_practical",
        "position",
        "chosen",
    )
    return _save_run_report(ranking, "validation_comparison")


def practical_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the selected (candidate, threshold) pairs that meet the minimum recall and precision, best first."""
    return evaluation.rank_practical_thresholds(
        evaluation.validation_metrics(_read_scores(spark, data_dir))
    )


def _evaluate_selected_model(scores: DataFrame) -> DataFrame:
    selection = evaluation.get_selected_model(
        evaluation.rank_candidates(evaluation.validation_metrics(scores))
    )
    return evaluation.compute_test_metrics(scores, selection)


def final_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the selected model on the test set, using the threshold fixed during validation."""
    return _save_run_report(
        _evaluate_selected_model(_read_scores(spark, data_dir)), "test_metrics"
    )


def final_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected model's confusion matrix on the test set."""
    return evaluation.confusion_matrix(
        _evaluate_selected_model(_read_scores(spark, data_dir))
    )


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected model's per-class and average precision, recall and F1."""
    return _save_run_report(
        evaluation.class_report(
            _evaluate_selected_model(_read_scores(spark, data_dir))
        ),
        "class_report",
    )
