from itertools import product

import pyarrow.parquet as pq
import pytest

from quaymart.ml import evaluation, queries
from quaymart.sources.schemas import TABLE_SCHEMAS
from quaymart.sources.tables import create_local_dataframe
from tests.comparison import collect_sorted_rows


def create_prediction_log(spark, **candidates: dict[str, list[tuple]]):
    """Build a prediction log from each candidate's (label, score) pairs, keyed by dataset split."""
    rows = [
        (name, split, *pair)
        for name, splits in candidates.items()
        for split in splits
        for pair in splits[split]
    ]
    return create_local_dataframe(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        TABLE_SCHEMAS["risk_scores"],
    )


def test_score_equal_to_threshold_is_predicted_positive(spark):
    scores_df = create_prediction_log(
        spark,
        exact={
            "validation": [(1, pct / 100) for pct in range(101)]
            + [(0, -3.0), (0, 1e300)]
        },
    )
    sweep_df = evaluation.threshold_sweep(scores_df)
    assert collect_sorted_rows(sweep_df, "threshold_pct", "tp", "fp") == [
        (pct, 101 - pct, 1) for pct in range(10, 91)
    ]


def test_roc_auc_matches_pairwise_concordance(spark, either_size):
    pairs = [(i * 7 % 3 % 2, i * 13 % 17 / 17) for i in range(200)]
    positive_scores, negative_scores = (
        [score for label, score in pairs if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a, b in product(positive_scores, negative_scores)
    )
    scores_df = create_prediction_log(
        spark,
        mixed={"test": pairs},
        flat={"test": [(0, 0.3), (1, 0.3)]},
        late={"test": [(1, 0.9)]},
    )
    assert collect_sorted_rows(
        evaluation.roc_auc(scores_df), "candidate_id", "roc_auc"
    ) == [
        ("flat", 0.5),
        ("late", None),
        (
            "mixed",
            pytest.approx(u_statistic / len(positive_scores) / len(negative_scores)),
        ),
    ]


EDGE_CASE_LOGS = {
    "nothing usable": {
        "a": {"validation": [(None, 0.5), (2, 0.5), (1, None)], "test": [(1, 0.5)]}
    },
    "chosen without test items": {
        "a": {"validation": [(1, 0.9), (0, 0.1)]},
        "": {"test": [(0, 0.0), (0, -0.0)]},
    },
    "nothing practical": {
        "one class": {"validation": [(0, 0.4)] * 3, "test": [(0, 0.4)] * 7},
        "timid": {
            "validation": [(1, 0.05), (1, 0.2), (0, 0.3)],
            "test": [(1, 0.1), (1, 0.1), (0, 0.15), (0, 0.7)],
        },
    },
}

QUERY_BY_STATEMENT = {
    "candidate_ranking": queries.rank_candidates,
    "final_test_metrics": queries.final_test_metrics,
    "class_report": queries.class_metrics_report,
    "roc_curve_points": queries.roc_curve_points,
}
