"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaymart.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_words(
    seed: int, count: int, alphabet: str = "bcdfglmnprstvaeiou"
) -> list[str]:
    """Generate random words; sequences from different seeds share no phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(5, 8))) for _ in range(count)]


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | list[str] | None]]
) -> DataFrame:
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return create_local_dataframe(spark, text_rows, "doc_id long, text string")


def add_unrelated_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add extra columns that operators must ignore without failing."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.`name")})
