from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quaymart.llm import queries, token_counts
from quaymart.sources.tables import create_local_dataframe, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_words, create_texts_df, add_unrelated_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    "twice",
    "twice",
    "<|endoftext|> 😀 é",
    " ".join(generate_words(1, 40_000)),
]


def get_vocabulary_path(filename):
    return token_counts.get_default_vocabulary_path().with_name(filename)


def get_reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_query_matches_per_document_token_counts(spark, small_dir, either_size):
    lengths = get_reference_token_counts(
        row.text for row in read_table(spark, small_dir, "documents").collect()
    )
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted({*lengths, *queries.CONTEXT_LIMITS})
    ]
    assert collect_sorted_rows(queries.token_lengths(spark, small_dir)) == expected


def test_quantiles_and_truncation_totals_with_ties(spark):
    histogram_df = create_local_dataframe(
        spark, [(0, 1), (4, 6), (9, 3)], "n_tokens long, documents long"
    )
    quantiles_df = token_counts.compute_length_quantiles(
        histogram_df, [0, 0.1, 0.11, 0.7, 0.71, 1]
    )
    assert collect_sorted_rows(quantiles_df) == [
        (0.0, 0),
        (0.1, 0),
        (0.11, 4),
        (0.7, 4),
        (0.71, 9),
        (1.0, 9),
    ]
    totals_df = token_counts.compute_truncation_totals(histogram_df, [4, 5, 100])
    assert collect_sorted_rows(
        totals_df, "n_tokens", "longer_documents", "truncated_tokens"
    ) == [(4, 3, 36), (5, 3, 39), (100, 0, 51)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_rows(spark, name):
    texts = (
        [*EDGE_CASE_TEXTS, "a" + " " * 1_100_000 + "b"]
        if name.endswith(".tiktoken")
        else EDGE_CASE_TEXTS
    )
    documents_df = add_unrelated_columns(
        create_texts_df(spark, [(None, text) for text in texts]),
        "n_tokens",
        "documents",
    )
    if name.endswith(".model"):
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_file=str(get_vocabulary_path(name))
        )
        lengths = [len(tokenizer.encode(text or "")) for text in texts]
    else:
        lengths = get_reference_token_counts(texts)
    assert dict(
        collect_sorted_rows(
            token_counts.compute_length_histogram(
                documents_df, get_vocabulary_path(name)
            )
        )
    ) == Counter(lengths)


def test_empty_table(spark):
    histogram_df = token_counts.compute_length_histogram(
        create_texts_df(spark, []), token_counts.get_default_vocabulary_path()
    )
    assert collect_sorted_rows(
        token_counts.compute_length_profile(histogram_df, [8])
    ) == [(8, 0, 0, None, 0, 0, 0)]
    assert token_counts.compute_length_quantiles(histogram_df, [0.5]).count() == 0
