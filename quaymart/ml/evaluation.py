"""Evaluation metrics and model selection based on prediction scores.

`scores` has one row per `candidate_id` and `order_item_id`, with its `dataset`, binary label
`actual_late` and `score`. Use `get_valid_scores` to build it from a prediction log.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, when

from quaymart.ml.split import TEST, VALIDATION
from quaymart.operators.ordering import position, with_running_totals
from quaymart.sources.tables import create_local_dataframe

LOWEST_THRESHOLD_PCT = 10
HIGHEST_THRESHOLD_PCT = 90

# Minimum recall and precision on the late class for a threshold to be of practical use.
PRACTICAL_RECALL, PRACTICAL_PRECISION = 0.70, 0.65

DEFAULT_THRESHOLD_TYPE = "default_0.5"
BEST_ACCURACY = "best_accuracy_validation"
BEST_F1 = "best_f1_validation"
PRACTICAL = "practical_threshold_validation"

# Sort keys that each threshold type maximises, in priority order. Remaining ties go to the lowest threshold.
_THRESHOLD_SORT_KEYS = {
    DEFAULT_THRESHOLD_TYPE: "threshold_pct = 50",
    BEST_ACCURACY: "accuracy, f1_late",
    BEST_F1: "f1_late, recall_late",
    PRACTICAL: "is_practical, if(is_practical, accuracy, f1_late), if(is_practical, f1_late, recall_late)",
}

CONFUSION_COUNT_COLUMNS = ("tp", "fp", "tn", "fn")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> tuple[str, str, str]:
    """Return SQL expressions for the precision, recall and F1 of one class."""
    return (
        _safe_divide_sql(tp, f"{tp} + {fp}"),
        _safe_divide_sql(tp, f"{tp} + {fn}"),
        _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    )


METRICS = {
    "accuracy": _safe_divide_sql("tp + tn", "tp + fp + tn + fn"),
    **dict(
        zip(
            ("precision_late", "recall_late", "f1_late"),
            _class_metrics_sql("tp", "fp", "fn"),
            strict=True,
        )
    ),
}


class ModelSelection(NamedTuple):
    """The selected model and threshold, fixed before evaluating on the test set."""

    candidate_id: str
    threshold_type: str
    threshold_pct: int


def get_valid_scores(prediction_log: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have a non-null score and a label of 0 or 1."""
    labelled = prediction_log.filter("score IS NOT NULL AND actual_late IN (0, 1)")
    return labelled.select(
        "candidate_id", "dataset", "order_item_id", "actual_late", "score"
    ).distinct()


def filter_by_dataset(scores: DataFrame, dataset: str) -> DataFrame:
    return scores.filter(col("dataset") == dataset)


def _class_counts() -> list[Column]:
    return [
        expr("count_if(actual_late = 1) AS late"),
        expr("count_if(actual_late = 0) AS punctual"),
    ]


def _with_metrics(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in METRICS.items())
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute each candidate's confusion counts and metrics at every threshold on the validation set.

    A single pass buckets the scores, rounded down to a whole percent. All thresholds are then
    evaluated from this histogram of at most 101 buckets per candidate.
    """
    rounded_pct = "int(rint(least(greatest(score, 0), 1) * 100))"
    score_bucket = expr(f"{rounded_pct} - int(score < {rounded_pct} / 100) AS reached")
    histogram = (
        filter_by_dataset(scores, VALIDATION)
        .groupBy("candidate_id", score_bucket)
        .agg(*_class_counts())
    )
    thresholds = expr(
        f"explode(sequence({LOWEST_THRESHOLD_PCT}, {HIGHEST_THRESHOLD_PCT}))"
    )
    counts = (
        histogram.withColumn("threshold_pct", thresholds)
        .groupBy("candidate_id", "threshold_pct")
        .agg(
            expr("sum(if(reached >= threshold_pct, late, 0)) AS tp"),
            expr("sum(if(reached >= threshold_pct, punctual, 0)) AS fp"),
            expr("sum(if(reached < threshold_pct, punctual, 0)) AS tn"),
            expr("sum(if(reached < threshold_pct, late, 0)) AS fn"),
        )
    )
    return _with_metrics(counts)


def _compute_cumulative_counts(scores: DataFrame) -> DataFrame:
    """Return class counts per distinct score, with running totals by descending score and overall totals."""
    group_keys = ["candidate_id", "dataset"]
    score_counts = (
        scores.groupBy(*group_keys, "score")
        .agg(*_class_counts())
        .withColumn("points", lit(1))
    )
    return with_running_totals(
        score_counts, group_keys, [desc("score")], ["late", "punctual", "points"]
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per candidate and dataset. The AUC is null if either class is absent."""
    # For each negative, count higher-scoring positives twice and ties once, so ties get half weight.
    doubled_u_statistic = "sum(CAST(punctual AS decimal(18)) * CAST(2 * running_late - late AS decimal(18)))"
    return (
        _compute_cumulative_counts(scores)
        .groupBy("candidate_id", "dataset")
        .agg(
            F.sum("late").alias("positives"),
            F.sum("punctual").alias("negatives"),
            expr(
                f"try_divide(double({doubled_u_statistic}), 2D * sum(late) * sum(punctual)) AS roc_auc"
            ),
        )
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Return every point of each candidate's ROC curve on the test set, starting from (0, 0)."""
    point = """struct(running_points AS point_no, score,
                      try_divide(running_punctual, total_punctual) AS fpr,
                      try_divide(running_late, total_late) AS tpr)"""
    origin = "struct(0L AS point_no, double(NULL) AS score, 0D AS fpr, 0D AS tpr)"
    return _compute_cumulative_counts(filter_by_dataset(scores, TEST)).selectExpr(
        "candidate_id",
        f"inline(if(running_points = 1, array({origin}, {point}), array({point})))",
    )


def select_thresholds(sweep: DataFrame) -> DataFrame:
    """Select the best sweep row for each candidate and `threshold_type`."""
    is_practical_sql = f"recall_late >= {PRACTICAL_RECALL}D AND precision_late >= {PRACTICAL_PRECISION}D"
    columns = ", ".join(
        ["threshold_pct", *CONFUSION_COUNT_COLUMNS, *METRICS, "is_practical"]
    )
    best_row_exprs = (
        f"max_by(struct('{name}' AS threshold_type, {columns}), struct({sort_keys}, -threshold_pct))"
        for name, sort_keys in _THRESHOLD_SORT_KEYS.items()
    )
    candidates = sweep.withColumn("is_practical", expr(is_practical_sql)).groupBy(
        "candidate_id"
    )
    selected = candidates.agg(expr(f"array({', '.join(best_row_exprs)}) AS picks"))
    return selected.selectExpr("candidate_id", "inline(picks)")


def validation_metrics(scores: DataFrame, sweep: DataFrame | None = None) -> DataFrame:
    """Return the selected thresholds joined with each candidate's validation `roc_auc`."""
    auc_scores = roc_auc(filter_by_dataset(scores, VALIDATION)).select(
        "candidate_id", "roc_auc"
    )
    return select_thresholds(threshold_sweep(scores) if sweep is None else sweep).join(
        auc_scores, "candidate_id"
    )


def rank_candidates(metrics: DataFrame) -> DataFrame:
    """Add each candidate's rank (`position`) per threshold type, and flag one row as `chosen`.

    The chosen row is the best `PRACTICAL` row that meets the minimum recall and precision,
    falling back to the best row by F1.
    """
    is_f1_threshold = col("threshold_type") == BEST_F1
    sort_keys = [
        when(is_f1_threshold, col("f1_late")),
        col("accuracy"),
        col("f1_late"),
        col("roc_auc"),
    ]
    rank = position(
        *(key.desc() for key in sort_keys), "candidate_id", within=["threshold_type"]
    )
    is_eligible = (col("threshold_type") == PRACTICAL) & col("is_practical")
    is_selected = position(is_eligible.desc(), is_f1_threshold.desc(), "position") == 1
    return metrics.withColumn("position", rank).withColumn("chosen", is_selected)


def rank_practical_thresholds(metrics: DataFrame) -> DataFrame:
    """Rank the selected thresholds that meet the minimum recall and precision, across all threshold types."""
    rank = position(
        desc("accuracy"),
        desc("f1_late"),
        desc("roc_auc"),
        "candidate_id",
        "threshold_type",
    )
    return metrics.filter("is_practical").select(
        rank.alias("position"), *ModelSelection._fields, *METRICS, "roc_auc"
    )


def get_selected_model(ranking: DataFrame) -> ModelSelection | None:
    row = ranking.filter("chosen").select(*ModelSelection._fields).first()
    return None if row is None else ModelSelection(*row)


def compute_test_metrics(
    scores: DataFrame, selection: ModelSelection | None
) -> DataFrame:
    """Return one row with the selected model's confusion counts and metrics on the test set."""
    selection_df = create_local_dataframe(
        scores.sparkSession,
        [selection] if selection else [],
        "candidate_id string, threshold_type string, threshold_pct int",
    )
    candidate_id, threshold = (
        (selection.candidate_id, selection.threshold_pct / 100)
        if selection
        else (None, None)
    )
    test_scores = filter_by_dataset(scores, TEST).filter(
        col("candidate_id") == candidate_id
    )
    predicted_late = col("score") >= threshold
    is_late = col("actual_late") == 1
    outcomes = (
        predicted_late & is_late,
        predicted_late & ~is_late,
        ~predicted_late & ~is_late,
        ~predicted_late & is_late,
    )
    counts = test_scores.groupBy("candidate_id").agg(
        *(
            count_if(outcome).alias(name)
            for name, outcome in zip(CONFUSION_COUNT_COLUMNS, outcomes, strict=True)
        )
    )
    metrics = _with_metrics(selection_df.join(counts, "candidate_id", "left").fillna(0))
    return metrics.join(
        roc_auc(test_scores).select("candidate_id", "roc_auc"), "candidate_id", "left"
    )


def confusion_matrix(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "stack(2, 0, tn, fp, 1, fn, tp) AS (actual_late, predicted_0, predicted_1)"
    )


def class_report(metrics: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    on_time_metrics = _class_metrics_sql("tn", "fn", "fp")
    late_metrics = _class_metrics_sql("tp", "fp", "fn")
    metric_pairs = list(zip(on_time_metrics, late_metrics, strict=True))
    total = "tp + fp + tn + fn"
    rows = {
        "0": (*on_time_metrics, "tn + fp"),
        "1": (*late_metrics, "tp + fn"),
        "accuracy": ("accuracy", "accuracy", "accuracy", total),
        "macro avg": (*(f"({a} + {b}) / 2" for a, b in metric_pairs), total),
        "weighted avg": (
            *(
                _safe_divide_sql(f"{a} * (tn + fp) + {b} * (tp + fn)", total)
                for a, b in metric_pairs
            ),
            total,
        ),
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in rows.items()
    )
    return metrics.selectExpr(
        f"stack({len(rows)}, {stack_args}) AS (report_row, class_precision, class_recall, class_f1, support)"
    )
