import zlib

import numpy as np
import pytest

from quaymart.llm import language_id, queries
from quaymart.llm.byte_network import ByteNetwork, NetworkConfig
from quaymart.sources.tables import create_local_dataframe, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_words, create_texts_df, add_unrelated_columns

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"north": "abcdefg", "south": "tuvwxyzñ"}
FAST_DESIGN = NetworkConfig(steps=150)


def labelled(spark):
    rows = [
        (" ".join(generate_words(seed, 60, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, "west"), ("123", "east"), ("abc", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        add_unrelated_columns(labelled(spark), "count", "turn"), design=FAST_DESIGN
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    network = ByteNetwork(9, filters, rng.normal(size=(6, 4)), rng.normal(size=4))
    windows = rng.integers(0, 6, (9, 5)).astype(np.uint8)
    labels = rng.integers(0, 4, 5)
    loss, gradients = network.gradients(windows, labels)
    assert -np.log(
        network.probabilities(windows)[np.arange(5), labels]
    ).mean() == pytest.approx(loss, rel=1e-3)
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        perturbation = rng.normal(size=parameter.shape) * 1e-7
        parameter += perturbation
        assert network.gradients(windows, labels)[0] - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        parameter -= perturbation


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        queries.languages(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_training_ignores_row_order_and_unrelated_columns(spark, model):
    retrained_model = language_id.train(
        labelled(spark).repartition(5), design=FAST_DESIGN
    )
    assert model.languages == retrained_model.languages == ("north", "south")
    assert np.array_equal(model.network.weights, retrained_model.network.weights)


def test_edge_case_rows_and_full_text_scoring(spark, model):
    mixed_language_words = generate_words(
        1, 20_000, ALPHABETS["north"]
    ) + generate_words(2, 80_000, ALPHABETS["south"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … 😀"),
        (4, "BADGE"),
        (4, "BADGE"),
        (None, "ñuxy"),
        (5, mixed_language_words),
    ]
    documents = add_unrelated_columns(
        create_texts_df(spark, rows), "score", "lang", "lang_pred"
    )
    predictions = collect_sorted_rows(language_id.identify_languages(documents, model))
    assert [row[:2] for row in predictions] == [
        (None, "south"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "north"),
        (4, "north"),
        (5, "south"),
    ]
    assert predictions[1][2] == 0 and predictions[-1][2] == pytest.approx(
        0.82, abs=0.03
    )
    filtered_df = language_id.filter_by_language(documents, model)
    assert filtered_df.columns == documents.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(None,), (4,), (4,), (5,)]
    assert collect_sorted_rows(
        language_id.filter_by_language(documents, model, 0.9, ("south",)), "doc_id"
    ) == [(None,)]


def test_empty_tables(spark, model):
    assert (
        language_id.identify_languages(create_texts_df(spark, []), model).count() == 0
    )
    untrained_model = language_id.train(labelled(spark).limit(0))
    documents = create_texts_df(spark, [(1, "abc"), (2, "4")])
    assert collect_sorted_rows(
        language_id.identify_languages(documents, untrained_model)
    ) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert collect_sorted_rows(
        language_id.filter_by_language(documents, untrained_model), "doc_id"
    ) == [(1,)]
