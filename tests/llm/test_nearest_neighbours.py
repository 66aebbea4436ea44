import math
from collections import defaultdict

import numpy as np
import pytest

from quaymart.llm import nearest_neighbours, queries
from quaymart.llm.centroids import CentroidGraph
from quaymart.llm.nearest_neighbours import search
from quaymart.llm.vector_index import IndexConfig, build_index
from quaymart.sources.tables import create_local_dataframe, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import add_unrelated_columns


def vectors(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")


def compute_recall(result_df, matrix, k):
    """Return recall@k, asserting that each query has `k` correctly scored and ranked neighbours."""
    matrix = matrix.astype(np.float64)
    neighbours_by_query = defaultdict(list)
    hits = 0
    for query_id, rank, vec_id, score in collect_sorted_rows(
        result_df, "query_id", "rank", "vec_id", "score"
    ):
        assert rank == len(
            neighbours_by_query[query_id]
        ) + 1 and score == pytest.approx(matrix[query_id] @ matrix[vec_id], 1e-12)
        neighbours_by_query[query_id].append((-score, vec_id))
    assert set(neighbours_by_query) == set(range(0, len(matrix), 20))
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        exact_ranking = np.argsort(
            -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(exact_ranking[exact_ranking != query_id][:k])
        )
    return hits / k / len(neighbours_by_query)


def test_graph_search_finds_centroids_within_distance_ratio():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(600, 6))
    points = rng.normal(size=(50, 6))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    graph = CentroidGraph.of(centroids, 16)
    assert np.array_equal(
        graph.select(points, 2.0, 16, 1),
        distances <= 2 * distances.min(axis=1, keepdims=True),
    )
    assert graph.select(points, np.inf, 4, 1).all()


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest_neighbours, "TILE_ROWS", 150)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 16))[
        rng.integers(40, size=6_000)
    ] + spread * rng.normal(size=(6_000, 16))
    matrix = (matrix * rng.uniform(0.5, 1.5, (6_000, 1))).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix))
    index = build_index(vectors_df, IndexConfig(list_size=100))
    assert index.homes.sum() == 6_000 < index.sizes.sum()
    result_df = search(index, vectors_df.filter("vec_id % 20 = 0"), 10)
    recall = compute_recall(result_df, matrix, 10)
    assert recall >= 0.9 and result_df.first().measured_recall == pytest.approx(
        recall, abs=0.04
    )


def test_nearest_vectors_query_recall(spark, medium_dir):
    matrix = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert compute_recall(queries.nearest_vectors(spark, medium_dir), matrix, 20) >= 0.9


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, 1]),
        (4, [-1, 0]),
        (None, [9, 9]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = add_unrelated_columns(
        vectors(spark, rows), "id", "vector", "key", "rank"
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 4)"),
        5,
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, 2.0),
        (3, 3, 4, -2.0),
    ]


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(0, [1])])
    for indexed_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(indexed_df), query_df, 3).collect() == []
