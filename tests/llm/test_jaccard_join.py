import random
import re
from itertools import combinations

import pytest

from quaymart.llm import jaccard_join, queries, shingle_sets
from quaymart.llm.components import connected_components
from quaymart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from quaymart.llm.steps import checkpoint_store
from quaymart.llm.words import WORD_PATTERN
from quaymart.sources.tables import create_local_dataframe, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_words, create_texts_df, add_unrelated_columns


def get_shingles(text, width):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(shingles_by_id, threshold_pct):
    pairs = (
        (a, b, len(shingles_by_id[a] & shingles_by_id[b]))
        for a, b in combinations(sorted(shingles_by_id), 2)
    )
    return {
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingles_by_id[a]) + len(shingles_by_id[b]) - overlap)
    }


def cluster_by_brute_force(rows, width, threshold_pct):
    shingles_by_id = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    component_by_id = {doc_id: doc_id for doc_id in shingles_by_id}
    for a, b in all_links(shingles_by_id, threshold_pct):
        low, high = sorted((component_by_id[a], component_by_id[b]))
        component_by_id = {
            doc_id: low if component == high else component
            for doc_id, component in component_by_id.items()
        }
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), component_by_id[doc_id])
        for doc_id in shingles_by_id
    )


def generate_near_duplicates():
    """Generate clusters of texts by editing earlier members, with many pairs near the similarity threshold."""
    rng = random.Random(5)
    vocabulary = generate_words(0, 12)
    texts = []
    for cluster_index in range(8):
        members = [rng.choices(vocabulary, k=15 + 9 * cluster_index)]
        for _ in range(25):
            words = list(rng.choice(members))
            edit_index = rng.randrange(len(words))
            words[edit_index : edit_index + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


def test_groups_match_brute_force_with_split_lists_and_salted_shingles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_PART", 3)
    monkeypatch.setattr(shingle_sets, "BUSY_FROM_SETS", 8)
    rows = generate_near_duplicates()
    actual = find_similarity_groups(
        create_texts_df(spark, rows).repartition(3), SimilarityConfig(3, 0.85)
    )
    assert collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == cluster_by_brute_force(rows, 3, 85)


@pytest.mark.parametrize(("orders", "in_waves"), [(1, False), (4, False), (3, True)])
def test_pairs_match_brute_force(spark, monkeypatch, orders, in_waves):
    if in_waves:
        monkeypatch.setattr(shingle_sets, "WAVES_FROM_BUCKETS", 1)
        monkeypatch.setattr(shingle_sets, "WAVES", 3)
        monkeypatch.setattr(shingle_sets, "BUSY_FROM_SETS", 8)
    rows = generate_near_duplicates()
    actual = find_similar_pairs(
        create_texts_df(spark, rows), SimilarityConfig(2, 0.7, orders)
    )
    set_key_by_id = dict(collect_sorted_rows(actual.members, "doc_id", "set_key"))
    similar_pairs = all_links(
        {doc_id: get_shingles(text, 2) for doc_id, text in rows}, 70
    )
    expected = {
        tuple(sorted((set_key_by_id[a], set_key_by_id[b])))
        for a, b in similar_pairs
        if set_key_by_id[a] != set_key_by_id[b]
    }
    assert collect_sorted_rows(actual.pairs, "left", "right") == sorted(expected)


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    actual = queries.jaccard_groups(spark, small_dir)
    assert collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == cluster_by_brute_force(rows, 4, 85)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(1, 20)
    actual = find_similarity_groups(
        create_texts_df(spark, [(1, words), (2, words[:17]), (3, words[4:])]),
        SimilarityConfig(1, 0.85),
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_edge_case_rows(spark):
    long_document = generate_words(2, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (5, "two\tWORDS"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(None, "two words"), (8, long_document), (9, long_document[5:])]
    documents = add_unrelated_columns(
        create_texts_df(spark, rows), "size", "set_key", "root", "component_id"
    )
    assert collect_sorted_rows(find_similarity_groups(documents)) == [
        (None, 1, 4, 4),
        (1, 0, 1, 1),
        (2, 0, 2, 1),
        (3, 0, 3, 1),
        (4, 1, 4, 4),
        (5, 1, 4, 4),
        (5, 1, 4, 4),
        (6, 1, 6, 1),
        (7, 1, 7, 1),
        (8, 149_996, 8, 2),
        (9, 149_991, 8, 2),
    ]


def test_deduplication_keeps_one_row_per_group(spark, either_size):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (5, "c"),
        (5, "d"),
        (None, "e"),
    ]
    documents = add_unrelated_columns(
        create_texts_df(spark, rows), "rows", "is_first", "row"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "d"),
    ]


def test_empty_table(spark):
    assert find_similarity_groups(create_texts_df(spark, [])).count() == 0


def test_connected_components_of_shuffled_path_and_star_graphs(spark, as_if_large):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        (7, 7),
    ]
    with checkpoint_store(spark) as store:
        roots = collect_sorted_rows(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long").repartition(8),
                store,
            )
        )
    assert roots == [(node, 0) for node in range(1, 200)] + [
        (node, 1_000) for node in (*range(1_001, 1_300), 2_000)
    ]
