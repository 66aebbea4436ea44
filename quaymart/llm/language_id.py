"""Language identification with a byte-level convolutional network trained on the corpus's labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from quaymart.llm import byte_network
from quaymart.llm.arrays import chunk_ranges
from quaymart.llm.byte_network import ByteNetwork, NetworkConfig
from quaymart.llm.words import decode_texts
from quaymart.operators.sizing import temporary_materializer
from quaymart.session import ship_package

UNDETERMINED = "und"
EXCERPT_CHARACTERS = 256

_PREDICTION_SCHEMA = "lang string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. With no labels, every text is undetermined."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's `lang`. `score` is its mean probability across windows, weighted by letter count."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for row_slice in chunk_ranges(texts) if self.languages else ():
            chunk = decode_texts(texts[row_slice])
            windows, window_offsets = byte_network.split_into_windows(
                list(map(_encode_text, chunk)), self.network.window_bytes
            )
            letter_counts = ((windows - ord("a") < 26) | (windows >= 0x80)).sum(axis=0)
            weighted_probs = np.add.reduceat(
                self.network.probabilities(windows) * letter_counts[:, None],
                window_offsets,
            )
            has_letter = np.array([any(map(str.isalpha, text)) for text in chunk])
            label_ids[row_slice] = np.where(
                has_letter, weighted_probs.argmax(axis=1), len(self.languages)
            )
            np.divide(
                weighted_probs.max(axis=1),
                weighted_probs.sum(axis=1),
                out=scores[row_slice],
                where=has_letter,
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels[label_ids], pa.string()), scores], ["lang", "score"]
        )


def _encode_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def train(
    labelled_docs: DataFrame,
    sample_rows: int = 20_000,
    design: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null language or no letters.

    The network is fitted on at most `sample_rows` excerpts of `EXCERPT_CHARACTERS` characters, one
    from a random offset in each sampled text, roughly balanced across languages. Sampling is based
    on text hashes, so it is independent of row order, and duplicate texts count once.
    """
    examples = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna(subset="lang")
    with temporary_materializer(labelled_docs.sparkSession) as checkpoint:
        lang_counts = checkpoint(examples.groupBy("lang").count())
        rows_per_lang = sample_rows / max(lang_counts.count(), 1)
        sample_hash = pmod(xxhash64("text", lit(design.seed)), lit(2**40))
        start = (
            sample_hash % greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1)) + 1
        )
        sample = (
            examples.join(lang_counts, "lang")
            .withColumn("turn", sample_hash / 2**40 * col("count"))
            .filter((col("turn") < rows_per_lang) & col("text").rlike(r"\p{L}"))
            .select(
                "turn",
                "lang",
                substr("text", start.cast("int"), lit(EXCERPT_CHARACTERS)).alias(
                    "text"
                ),
            )
            .distinct()
            .orderBy("turn", "lang", "text")
            .limit(sample_rows)
            .toArrow()
        )
    if not len(sample):
        return LanguageModel((), None)
    languages, label_ids = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    excerpts = list(map(_encode_text, decode_texts(sample["text"])))
    return LanguageModel(
        tuple(languages),
        byte_network.train(excerpts, label_ids, len(languages), design),
    )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    ship_package(documents.sparkSession)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(documents["text"].cast("string"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, including duplicates.

    Each prediction depends only on the row's full text. Null texts and texts without letters get
    `und` with score 0. Ties are broken by language name. Null ids are passed through, empty input
    returns no rows, and no other columns are read.
    """
    prediction = _predict_language(documents, model)
    return documents.select(
        "doc_id",
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep documents classified as one of `languages` (default: any) with a score of at least `min_score`.

    All columns are preserved. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(documents["text"].rlike(r"\p{L}"))
    prediction = _predict_language(documents, model)
    is_target_language = prediction["lang"].isin(*(languages or model.languages))
    return documents.filter(is_target_language & (prediction["score"] >= min_score))
