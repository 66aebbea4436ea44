from collections import Counter, defaultdict

import numpy as np
import pytest

from quaymart.llm import mixing, queries
from quaymart.sources.tables import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import add_unrelated_columns


def corpus(spark, rows):
    """Build a DataFrame of synthetic documents from (doc_id, source, word count) tuples."""
    text_rows = [
        (doc_id, source, None if word_count is None else "w\t" * word_count)
        for doc_id, source, word_count in rows
    ]
    return create_local_dataframe(
        spark, text_rows, "doc_id long, source string, text string"
    )


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, target in targets.items()
            if target > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / source_sizes[source]) < 1 and row.copies <= 3
            for row in rows
            if row.size
        )


def test_pivotal_rounding_preserves_total_and_inclusion_probabilities():
    word_counts = np.array([1, 2, 3, 10, 10, 40, 7])
    probabilities = np.array([0.5, 0.1, 0.9, 0.3, 0.3, 0.6, 0.05])
    samples = np.array(
        [
            mixing.pivotal_round(
                np.arange(7), word_counts, word_counts * probabilities, seed
            )
            for seed in range(3_000)
        ]
    )
    assert np.allclose(samples.sum(axis=1), word_counts @ probabilities)
    assert (((samples > 0) & (samples < word_counts)).sum(axis=1) <= 1).all()
    assert samples.mean(axis=0) / word_counts == pytest.approx(probabilities, abs=0.03)


def test_deep_tree_meets_capped_targets_regardless_of_row_order(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "ROWS_PER_NODE", 8)
    rows = [
        (doc_id, ("hot", "hot", "é", None)[doc_id % 4], 1 + doc_id % 23)
        for doc_id in range(400)
    ]
    documents = corpus(spark, [*rows, (400, "Tiny", 3), (401, "a", 0), (402, "b", 170)])
    plan = mixing.plan_mix(documents, queries.SOURCE_WEIGHTS)
    assert_meets_targets(plan)
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        mixing.plan_mix(documents.repartition(5), queries.SOURCE_WEIGHTS)
    )


def test_small_documents_offset_rounding_error_of_large_document(spark):
    rows = [
        (0, "a", 3_000),
        *((doc_id, "a", 20 + doc_id % 7) for doc_id in range(1, 200)),
    ]
    plan = mixing.plan_mix(
        corpus(spark, rows), queries.SOURCE_WEIGHTS, share=0.4
    ).collect()
    assert abs(sum(row.taken for row in plan) - plan[0].target) < 27


def test_query_meets_targets(spark, small_dir):
    assert_meets_targets(queries.source_mix(spark, small_dir))


def test_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 2),
        (2, "a", None),
        (3, None, 0),
        (4, None, 6),
        (5, "b", 300_000),
    ]
    documents = add_unrelated_columns(
        corpus(spark, rows), "key", "copies", "copy_no", "size"
    )
    mixed_df = mixing.mix(
        documents, mixing.named_weights({"a": 1, None: 1}), max_repeats=2
    )
    assert mixed_df.columns == documents.columns
    expected_counts = {
        (doc_id, copy_no): 1 + (doc_id == 1)
        for doc_id in (None, 1, 4)
        for copy_no in (1, 2)
    }
    assert (
        Counter(collect_sorted_rows(mixed_df, "doc_id", "copy_no")) == expected_counts
    )


def test_empty_table(spark):
    assert mixing.plan_mix(corpus(spark, []), queries.SOURCE_WEIGHTS).count() == 0
