import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymart.llm import queries, substring_dedup
from quaymart.llm.compact_windows import (
    compact_windows,
    find_repeated_spans,
    min_required_matches,
)
from quaymart.llm.rare_shingles import companions, select_probe_positions
from quaymart.llm.substring_dedup import (
    DedupConfig,
    compute_passage_removals,
    deduplicate_passages,
)
from quaymart.llm.words import Words
from quaymart.operators.sizing import materialize
from quaymart.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_words, create_texts_df, add_unrelated_columns


def find_exact_duplicate_positions(rows, ngram_size):
    """Return, per document, the word positions covered by an n-gram that also occurs in a lower-id document."""
    seen, positions = set(), {}
    for doc_id, words in sorted(rows):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        positions[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return positions


def find_near_duplicate_positions(rows):
    """Return, per document, the word positions to remove after comparing it with all lower ids at every shift."""
    shingles = {
        doc_id: Words.of([" ".join(words)]).shingles(5)[0]
        for doc_id, words in sorted(rows)
    }
    postings = {}
    positions = {doc_id: set() for doc_id in shingles}
    for doc_id, doc_shingles in shingles.items():
        shifts = {
            (source_id, source_pos - pos)
            for pos, shingle in enumerate(doc_shingles)
            for source_id, source_pos in postings.get(shingle, [])
        }
        for source_id, shift in shifts:
            for start, stop in find_repeated_spans(
                doc_shingles, shingles[source_id], (shift - 8, shift + 8), 46, 0.8
            )[0]:
                positions[doc_id].update(range(start, stop + 4))
        for pos, shingle in enumerate(doc_shingles):
            postings.setdefault(shingle, []).append((doc_id, pos))
    return positions


def replace_words(words, *positions, edit="changed"):
    # The edits are synthetic test data.
    return [edit if pos in positions else word for pos, word in enumerate(words)]


def collect_removed_positions(removals_df):
    return {
        row.doc_id: {
            passage.first_word + offset
            for passage in row.passages
            for offset in range(passage.n_words)
        }
        for row in removals_df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-4, 4), max_size=20), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_every_long_subsequence_lies_in_one_window_with_its_min_hash(texts, min_length):
    hashes = np.array([value << 32 for text in texts for value in text], np.int64)
    windows = compact_windows(
        hashes, np.cumsum([0, *map(len, texts)]), min_length
    ).T.tolist()
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                centres = [
                    c
                    for window_doc_id, left, c, right in windows
                    if window_doc_id == doc_id and left <= start <= c < end <= right
                ]
                assert [text[centre] for centre in centres] == [min(text[start:end])]


def test_exact_duplicates_match_brute_force(spark, as_if_large):
    rng, rows = random.Random(1), []
    sources = [generate_words(1, 60), generate_words(2, 40), generate_words(3, 3) * 12]
    for doc_id in range(-5, 120):
        words = []
        for part in range(3):
            start = rng.randrange(30)
            words += (
                generate_words(1_000 + 10 * doc_id + part, 4)
                + rng.choice(sources)[start:][: rng.randint(8, 17)]
            )
        rows.append((doc_id, words))
    removals_df = compute_passage_removals(
        create_texts_df(spark, rows).repartition(3), DedupConfig(14, 3, similarity=1.0)
    )
    assert collect_removed_positions(removals_df) == find_exact_duplicate_positions(
        rows, 14
    )


def test_removes_only_near_duplicates_meeting_length_and_similarity_thresholds(spark):
    passage = generate_words(1, 120)
    edited = [*passage[:40], "changed", *passage[41:84], "inserted", *passage[84:]]
    dissimilar = [word if pos % 15 else "changed" for pos, word in enumerate(passage)]
    contents = [passage, edited, dissimilar, passage[:49], passage[:50]]
    rows = [
        (
            doc_id,
            generate_words(10 + doc_id, 30) + words + generate_words(20 + doc_id, 30),
        )
        for doc_id, words in enumerate(contents)
    ]
    actual = {
        row.doc_id: row
        for row in compute_passage_removals(create_texts_df(spark, rows)).collect()
    }
    assert [list(map(tuple, actual[doc_id].passages)) for doc_id in range(5)] == [
        [],
        [(30, 121, 0)],
        [],
        [],
        [(30, 50, 0)],
    ]
    assert [actual[doc_id].shares_passage for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert (
        actual[1].text == " ".join(generate_words(11, 30) + generate_words(21, 30))
        and actual[1].removed_words == 121
    )
    assert actual[3].text == " ".join(rows[3][1]) and actual[3].removed_words == 0


def test_near_duplicates_match_brute_force_despite_earlier_partial_matches(
    spark, as_if_large
):
    rows = []
    for case in range(90):
        passage = generate_words(case, 80)
        parts = [
            passage[start : start + 20] + generate_words(500 + 100 * case + start, 30)
            for start in range(0, 70, 10)
        ]
        earlier_docs = [
            [*parts, passage],
            [replace_words(passage, *range(7, 80, 15), edit="loose"), passage],
            [[word for part in parts for word in part] + passage],
        ][case % 3]
        rows += [(100 * case + i, words) for i, words in enumerate(earlier_docs)]
        rows.append(
            (
                100 * case + 99,
                generate_words(-case - 20_000, 30) + replace_words(passage, 40),
            )
        )
    actual = collect_removed_positions(
        compute_passage_removals(create_texts_df(spark, rows))
    )
    expected = find_near_duplicate_positions(rows)
    duplicate_ids = [doc_id for doc_id, positions in expected.items() if positions]
    assert len(duplicate_ids) == 90
    assert all(positions <= expected[doc_id] for doc_id, positions in actual.items())
    assert (
        sum(actual[doc_id] == expected[doc_id] for doc_id in duplicate_ids)
        / len(duplicate_ids)
        >= 0.97
    )


def test_finds_source_when_every_shingle_has_high_document_frequency(spark):
    passage = generate_words(1, 80)
    contents = [passage[:30], passage[20:60], passage[50:]] * 250 + [
        passage,
        replace_words(passage, 40),
    ]
    rows = [
        (doc_id, generate_words(10 + doc_id, 30) + words)
        for doc_id, words in enumerate(contents)
    ]
    actual = (
        compute_passage_removals(create_texts_df(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert [(row.doc_id, list(map(tuple, row.passages))) for row in actual] == [
        (751, [(30, 80, 750)])
    ]


def test_texts_sharing_only_single_word_runs_are_not_paired(spark, monkeypatch):
    original_wave = substring_dedup._wave
    candidate_counts = []

    def wave_spy(*args):
        candidates_df = original_wave(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(substring_dedup, "_wave", wave_spy)
    # Synthetic repeated-word texts: each word occurs in many texts, but each word pair in only two.
    word_pairs = [
        (first, second)
        for first in generate_words(1, 12)
        for second in generate_words(2, 12)
    ]
    texts = [
        [first] * length + [second] * (50 - length)
        for first, second in word_pairs
        for length in (6, 35)
    ]
    assert not any(
        collect_removed_positions(
            compute_passage_removals(create_texts_df(spark, enumerate(texts)))
        ).values()
    )
    assert sum(candidate_counts) == len(word_pairs)


def test_texts_sharing_only_boilerplate_are_not_paired_after_first_wave(
    spark, monkeypatch
):
    original_wave = substring_dedup._wave
    pairs_by_wave = []

    def wave_spy(*args):
        candidates_df = original_wave(*args)
        pairs_by_wave.append(set(collect_sorted_rows(candidates_df, "id", "source")))
        return candidates_df

    monkeypatch.setattr(substring_dedup, "_wave", wave_spy)
    # Synthetic texts: many contain the same footer, and in a few it follows a long single-word run.
    footer = generate_words(1, 40)
    contents = [
        generate_words(100 + doc_id, 20) + footer + generate_words(1_000 + doc_id, 20)
        for doc_id in range(150)
    ]
    for word in generate_words(2, 8):
        contents += [[word] * 2_000, [word] * 100 + footer]
    rows = list(enumerate(contents))
    assert collect_removed_positions(
        compute_passage_removals(create_texts_df(spark, rows))
    ) == find_exact_duplicate_positions(rows, 50)
    assert pairs_by_wave[0] and pairs_by_wave[1:] == [set()]


def test_wave_processes_only_scheduled_candidate_sources(spark, monkeypatch):
    original_wave = substring_dedup._wave
    posting_stats = []
    candidate_counts = []

    def wave_spy(probes_df, postings_df, *args):
        candidates_df = original_wave(probes_df, postings_df, *args)
        matched_sources_df = (
            postings_df.join(probes_df, "shingle", "left_semi")
            .select("source")
            .distinct()
        )
        posting_stats.append((matched_sources_df.count(), postings_df.count()))
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(substring_dedup, "_wave", wave_spy)
    # Synthetic texts: many end in a notice just below the minimum length. The first and last also share a prefix.
    prefix = generate_words(1, 30)
    notice = generate_words(2, 45)
    contents = [
        prefix + notice[:19] + generate_words(3, 20),
        *(generate_words(10 + i, 20) + notice for i in range(900)),
    ]
    rows = enumerate([*contents, prefix + notice])
    assert not any(
        collect_removed_positions(
            compute_passage_removals(create_texts_df(spark, rows))
        ).values()
    )
    assert 0 < posting_stats[0][0] < 60
    assert posting_stats[1][1] < 20 * posting_stats[1][0]
    assert candidate_counts[1] and not any(candidate_counts[2:])


@pytest.mark.parametrize("busy_keys", [1, 50_000])
def test_companion_join_keys_are_built_only_for_probed_shingles(
    spark, monkeypatch, busy_keys
):
    monkeypatch.setattr(substring_dedup, "_BUSY_KEYS", busy_keys)
    # Three texts share 5,000 synthetic shingles. Every hundredth is probed, with the next one as its companion.
    segments_expr = (
        "array(struct(0L AS begin, sequence(0L, 9998L, 2L) AS shingles)) AS held"
    )
    postings_df = substring_dedup._explode_shingles(
        spark.range(3).selectExpr("id", "id AS key", segments_expr), "held"
    )
    probes_df = (
        spark.range(0, 5_000, 100)
        .toDF("place")
        .selectExpr(
            "3L AS id",
            "place",
            "2 * place AS shingle",
            "3L AS holders",
            "0L AS first_holder",
            "place AS last_place",
            "array(2 * place + 2) AS companions",
        )
    )
    runs_df = spark.range(0).selectExpr(
        "id AS source", "id AS shingle", "id AS source_place", "id AS source_last"
    )
    join_inputs = probes_df, postings_df.withColumnRenamed("id", "source"), runs_df
    keyed_probes_df, keyed_postings_df = substring_dedup._add_companion_join_keys(
        *join_inputs, DedupConfig(), materialize
    )
    expected = {
        (source_id, pos) for source_id in range(3) for pos in range(0, 5_000, 100)
    }
    assert (
        set(collect_sorted_rows(keyed_postings_df, "source", "source_place"))
        == expected
    )
    assert (
        set(
            collect_sorted_rows(
                keyed_postings_df.join(keyed_probes_df, "shingle"),
                "source",
                "source_place",
            )
        )
        == expected
    )


def test_removed_passage_is_paired_only_with_sources_that_could_extend_it(
    spark, monkeypatch
):
    original_wave = substring_dedup._wave
    pairs_by_wave = []

    def wave_spy(*args):
        candidates_df = original_wave(*args)
        pairs_by_wave.append(set(collect_sorted_rows(candidates_df, "id", "source")))
        return candidates_df

    monkeypatch.setattr(substring_dedup, "_wave", wave_spy)
    # Synthetic texts: many end in the same notice, and in a few it follows a run of a high-frequency word.
    notice = generate_words(1, 60)
    words = generate_words(2, 8)
    contents = [generate_words(100 + doc_id, 20) + notice for doc_id in range(150)]
    contents += [[word] * length for word in words for length in (2_000, 100)]
    rows = list(
        enumerate(
            [
                *contents,
                *([word] * 20 + notice for word in words),
                [words[0]] * 12 + notice,
            ]
        )
    )
    actual = collect_removed_positions(
        compute_passage_removals(create_texts_df(spark, rows))
    )
    assert actual == find_exact_duplicate_positions(rows, 50) and actual[174] == set(
        range(72)
    )
    assert (
        pairs_by_wave[0]
        and len(pairs_by_wave) == 2
        and pairs_by_wave[1] <= {(174, 166)}
    )


@pytest.mark.parametrize("busy_keys", [1, 50_000])
def test_finds_source_scheduled_in_third_wave(spark, monkeypatch, busy_keys):
    monkeypatch.setattr(substring_dedup, "_BUSY_KEYS", busy_keys)
    passage = generate_words(1, 80)
    edited = replace_words(passage, 40)
    contents = [edited[20:60], *[passage[:45], passage[35:]] * 700]
    rows = [
        (doc_id, generate_words(10 + doc_id, 30) + words)
        for doc_id, words in enumerate(contents)
    ]
    # Give the source the id with the highest hash so that it is scheduled last.
    source_id = (
        spark.range(2_000, 3_000)
        .selectExpr("max_by(id, pmod(xxhash64(id), 4294967296))")
        .first()[0]
    )
    rows += [
        (source_id, generate_words(2, 30) + passage),
        (3_000, generate_words(3, 30) + edited),
    ]
    actual = (
        compute_passage_removals(create_texts_df(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert [(row.doc_id, list(map(tuple, row.passages))) for row in actual] == [
        (3_000, [(30, 80, source_id)])
    ]


def test_texts_are_fetched_without_shuffle_and_compared_with_one_shuffle(
    spark, as_if_large
):
    texts_df = materialize(
        create_texts_df(
            spark, [(1, generate_words(1, 60)), (2, generate_words(1, 60))]
        ).toDF("id", "text")
    )
    spans_df = substring_dedup._find_candidate_spans(
        texts_df, DedupConfig(), materialize
    )

    def count_text_shuffles(df):
        df.collect()
        plan = df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        executed_exchange_ids = re.findall(
            r"\bExchange \((\d+)\)", plan.split("Initial Plan")[0]
        )
        return len(
            set(executed_exchange_ids)
            & set(re.findall(r"\((\d+)\) Exchange\nInput .*\btext#", plan))
        )

    assert (
        count_text_shuffles(
            substring_dedup._fetch_span_texts(spans_df, texts_df, lambda df: df)
        )
        == 0
    )
    assert (
        count_text_shuffles(
            substring_dedup._compare_candidates(
                spans_df, texts_df, texts_df, DedupConfig()
            )
        )
        == 1
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=12, max_size=40),
    st.integers(2, 12),
    st.floats(0.05, 1),
)
def test_every_similar_window_matches_at_least_one_companion(
    first_doc_ids, min_length, similarity
):
    positions = np.arange(len(first_doc_ids))[::-1]
    max_mismatches = min_length - min_required_matches(min_length, similarity)
    companions_by_probe = companions(
        positions,
        positions,
        np.array(first_doc_ids),
        positions >= 0,
        min_length,
        similarity,
    )
    for pos, companion_positions in zip(positions, companions_by_probe, strict=True):
        for start in range(
            max(pos - min_length + 1, 0), min(pos, len(positions) - min_length) + 1
        ):
            count_in_window = np.count_nonzero(
                (start <= companion_positions)
                & (companion_positions < start + min_length)
            )
            assert (
                companion_positions.tolist() == [pos]
                or count_in_window > max_mismatches
            )


def test_source_that_extends_removal_matches_a_probe_and_one_of_its_companions():
    rng = np.random.default_rng(1)
    positions = np.arange(200)
    extended_count = 0
    for _ in range(1_000):
        gap_start = rng.integers(80, 100)
        gap_length = rng.integers(5, 25)
        is_removed = (
            (30 <= positions)
            & (positions < 170)
            & ~((gap_start <= positions) & (positions < gap_start + gap_length))
        )
        start = rng.integers(0, 110)
        stop = rng.integers(80, 200)
        mismatch_start = gap_start + rng.integers(-3, 3)
        is_matched = (
            (start <= positions)
            & (positions < stop)
            & ~(
                (mismatch_start <= positions)
                & (positions < mismatch_start + rng.integers(11))
            )
        )
        spans = find_repeated_spans(
            positions << 32, np.where(is_matched, positions << 32, -1), (-8, 8), 46, 0.8
        )[0]
        if any(not is_removed[slice(*span)].all() for span in spans):
            extended_count += 1
            probe_positions = select_probe_positions(
                rng.integers(2, 9, 200) * np.where(is_removed, 1, 100),
                is_removed,
                46,
                0.8,
            )
            first_doc_ids = np.cumsum(np.diff(is_removed, prepend=False))
            companions_by_probe = companions(
                positions,
                positions,
                first_doc_ids,
                np.isin(positions, probe_positions),
                46,
                0.8,
                is_removed,
            )
            assert any(
                is_matched[pos] and is_matched[companion_positions].any()
                for pos, companion_positions in zip(
                    probe_positions, companions_by_probe, strict=True
                )
            )
    assert extended_count > 300


def test_shingle_inside_long_passage_is_looked_up_once():
    positions = np.arange(100)
    assert [
        companion_positions.tolist()
        for companion_positions in companions(
            positions, positions, positions * 0, positions == 50, 46, 0.8
        )
    ] == [[50]]


def test_near_duplicate_single_word_runs_match_brute_force(spark):
    rows = []
    # Synthetic repeated-word texts. The interrupted runs put each run's signatures in an earlier document too.
    for case, word in enumerate(generate_words(1, 16)):
        source = (
            generate_words(100 + case, 20)
            + [word] * (42 + case % 8)
            + generate_words(200 + case, 20)
        )
        rows += enumerate([source, source, [word] * (50 + 9 * case)], start=10 * case)
        rows.append(
            (
                10 * case - 1,
                [
                    token
                    for separator in generate_words(300 + case, 30)
                    for token in ([word] * 5 + [separator]) * 10
                ],
            )
        )
    expected = find_near_duplicate_positions(rows)
    assert all(expected[10 * case + 2] for case in range(16))
    assert (
        collect_removed_positions(
            compute_passage_removals(create_texts_df(spark, rows))
        )
        == expected
    )


def test_removes_similar_spans_of_copy_below_similarity_threshold(spark):
    passage = generate_words(1, 89)
    rows = [
        (1, passage),
        (
            2,
            generate_words(2, 30)
            + replace_words(passage, 29, 59)
            + generate_words(3, 30),
        ),
    ]
    assert collect_removed_positions(
        compute_passage_removals(create_texts_df(spark, rows))
    ) == {1: set(), 2: set(range(30, 119))}


def test_finds_all_maximal_similar_spans():
    rng = random.Random(1)
    source = np.arange(150) << 32
    for _ in range(30):
        edited = source.copy()
        for pos in np.cumsum([rng.randint(28, 33) for _ in range(4)]):
            edited[pos - 4 : pos + 1] = -1
        match_positions = np.flatnonzero(edited == source).tolist()
        dense_window_starts = [
            start
            for start in range(105)
            if (edited == source)[start : start + 46].sum() >= 41
        ]
        covered_positions = {
            start + offset for start in dense_window_starts for offset in range(46)
        }
        similar_spans = [
            (first, last + 1)
            for i, first in enumerate(match_positions)
            for match_count, last in enumerate(match_positions[i:], start=1)
            if 46 <= last + 1 - first <= match_count * 9 / 8
            and covered_positions.issuperset(range(first, last + 1))
        ]
        maximal_spans = [
            (a, b)
            for a, b in similar_spans
            if sum(c <= a and b <= d for c, d in similar_spans) == 1
        ]
        assert (
            maximal_spans
            and find_repeated_spans(edited, source, (-8, 8), 46, 0.8)[0]
            == maximal_spans
        )


def test_query_removes_all_exact_duplicates_and_preserves_unique_documents(
    spark, small_dir
):
    documents = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    rows = [(doc_id, text.encode().lower().split()) for doc_id, text in documents]
    actual = collect_removed_positions(queries.repeated_passages(spark, small_dir))
    required = find_exact_duplicate_positions(rows, 50)
    possible = find_exact_duplicate_positions(rows, 20)
    assert any(required.values())
    assert all(
        required[doc_id] <= positions and (possible[doc_id] or not positions)
        for doc_id, positions in actual.items()
    )


def test_edge_case_rows(spark):
    passage = " ".join(generate_words(1, 60))
    long_text = " ".join(["again"] * 100_000 + generate_words(2, 50_000))
    rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, passage),
        (3, passage),
        (4, f" {passage.upper()}\n"),
    ]
    rows += [
        (5, f"Één 😀\n{passage}\tend"),
        (5, "another text"),
        (6, long_text),
        (7, f"new {long_text}"),
    ]
    documents_df = add_unrelated_columns(
        create_texts_df(spark, rows), "id", "key", "passages", "row", "rest"
    )
    deduplicated_df = deduplicate_passages(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (5, "another text"),
        (5, "Één 😀\nend"),
        (6, long_text),
        (7, "new "),
    ]


def test_empty_table(spark):
    assert compute_passage_removals(create_texts_df(spark, [])).collect() == []
