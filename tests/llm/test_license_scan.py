import pytest

from quaymart.llm import queries
from quaymart.llm.license_scan import scan_licenses
from quaymart.llm.license_templates import NOTICES, LicenseTemplate, phrase_template
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_words, create_texts_df, add_unrelated_columns
from tests.samples import run_reference_sql

NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in NOTICES}


def collect_spans_by_id(scan_results):
    return {
        row.doc_id: [
            (span.label, span.first_word, span.n_words, span.similarity)
            for span in row.spans
        ]
        for row in scan_results.collect()
    }


def test_base_phrases_match_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "license_phrases")
    actual = queries.licenses(spark, medium_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert {row.labels for row in actual.collect()} == {
        "",
        "apache,apache-2.0",
        "cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
    }


def test_edited_notices_are_merged_across_diagonals_and_verified(spark, either_size):
    words = generate_words(1, 50)
    rows = [
        (1, generate_words(2, 7) + words + words),
        (
            2,
            [
                *words[:10],
                "two",
                "more",
                *words[10:30],
                *words[31:40],
                "other",
                *words[41:],
            ],
        ),
        (3, words[:35]),
        (4, words[25:] + words[:25]),
        (5, [*words[:25], *generate_words(3, 40), *words[25:]]),
    ]
    assert collect_spans_by_id(
        scan_licenses(
            create_texts_df(spark, rows), [LicenseTemplate("own", " ".join(words))]
        )
    ) == {
        1: [("own", 7, 50, 1.0), ("own", 57, 50, 1.0)],
        2: [("own", 0, 51, pytest.approx(1 - 4 / 51))],
        3: [],
        4: [],
        5: [],
    }


def test_each_notice_matches_only_its_own_template(spark):
    spans_by_id = collect_spans_by_id(
        scan_licenses(
            create_texts_df(spark, enumerate(NOTICE_TEXT_BY_LABEL.values())), NOTICES
        )
    )
    assert [
        [(label, score) for label, _, _, score in spans_by_id[doc_id]]
        for doc_id in range(len(NOTICE_TEXT_BY_LABEL))
    ] == [[(label, 1.0)] for label in NOTICE_TEXT_BY_LABEL]


def test_repeated_fragment_does_not_match_a_notice(spark):
    assert collect_spans_by_id(
        scan_licenses(create_texts_df(spark, [(1, "free of charge " * 60_000)]))
    ) == {1: []}


def test_edge_case_rows(spark):
    repeated_phrase = "MIT_license;mit\nLICENSE"
    rows = [
        (1, None),
        (2, ""),
        (3, repeated_phrase),
        (3, repeated_phrase),
        (None, "wtfpl"),
        (4, "MİT license, émit license, mit"),
    ]
    rows += [(5, [*generate_words(1, 150_000), "mit license"])]
    documents = add_unrelated_columns(
        create_texts_df(spark, rows), "key", "words", "template", "spans"
    )
    scan_results = scan_licenses(
        documents,
        [phrase_template("mit", "MIT License"), phrase_template("wtfpl", "WTFPL")],
    )
    assert collect_sorted_rows(
        scan_results, "doc_id", "n_words", "spans.first_word"
    ) == [
        (None, 1, [0]),
        (1, 0, []),
        (2, 0, []),
        (3, 4, [0, 2]),
        (3, 4, [0, 2]),
        (4, 5, []),
        (5, 150_002, [150_000]),
    ]


def test_empty_table(spark):
    assert scan_licenses(create_texts_df(spark, [])).collect() == []
