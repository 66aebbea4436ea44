"""Token count statistics based on an exact histogram of document lengths.

The corpus is tokenized once and aggregated by length. The histogram is much smaller than the corpus
(n tokens allow at most sqrt(2n) distinct lengths). Totals, quantiles and the number of tokens retained
under any context limit are all derived from its suffix sums.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import lru_cache
from importlib import import_module
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, inline, lit, struct

from quaymart.llm.arrays import text_chunks
from quaymart.llm.words import decode_texts
from quaymart.operators.ordering import with_running_totals
from quaymart.operators.sizing import materialize
from quaymart.session import ship_package
from quaymart.sources.tables import create_local_dataframe

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 256 * 2**20
# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace runs this long would overflow the regex engine's stack when matching SPLIT_PATTERN.
_LONG_WHITESPACE_THRESHOLD = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_WHITESPACE_THRESHOLD},}})(?![\S\x1c-\x1f])"
)

TokenCounter = Callable[[list[str]], list[int]]


def get_default_vocabulary_path() -> Path:
    """Return the path of the default byte-level BPE vocabulary under `$TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _load_tiktoken_counter(vocab_bytes: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_bytes.splitlines())
    }
    split_encoder, unsplit_encoder = (
        import_module("tiktoken").Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"(?s).+")
    )

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_THRESHOLD
            else [text]
        )
        return sum(
            len((unsplit_encoder if i % 2 else split_encoder).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return lambda texts: list(map(count_tokens, texts))


def _load_huggingface_counter(vocab_bytes: bytes) -> TokenCounter:
    tokenizer = import_module("tokenizers").Tokenizer.from_buffer(vocab_bytes)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _load_sentencepiece_counter(vocab_bytes: bytes) -> TokenCounter:
    processor = import_module("sentencepiece").SentencePieceProcessor(
        model_proto=vocab_bytes
    )
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


# Loaders import lazily, so only the library for the given file format needs to be installed.
_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


@lru_cache(maxsize=1)
def _load_token_counter(suffix: str, vocab_bytes: bytes) -> TokenCounter:
    return _COUNTER_LOADERS[suffix](vocab_bytes)


def compute_length_histogram(
    documents: DataFrame, vocabulary_path: str | Path
) -> DataFrame:
    """Return a materialized histogram with the number of `documents` for each length `n_tokens`.

    The vocabulary file is broadcast to the executors. Rows are not deduplicated. Null or empty text
    has zero tokens, special token strings are encoded as ordinary text, and long texts are not
    truncated. Empty input returns an empty histogram. Only the `text` column is read.
    """
    spark = documents.sparkSession
    path = Path(vocabulary_path)
    if (
        path.suffix not in _COUNTER_LOADERS
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} is no {' or '.join(_COUNTER_LOADERS)} file of at most {MAX_VOCABULARY_BYTES:,} bytes"
        )
    ship_package(spark)
    suffix = path.suffix
    vocab_broadcast = spark.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            counts = _load_token_counter(suffix, vocab_broadcast.value)(
                decode_texts(chunk["text"])
            )
            yield pa.record_batch({"n_tokens": pa.array(counts, pa.int64())})

    token_counts = documents.select(col("text").cast("string")).mapInArrow(
        count_batch_tokens, "n_tokens long"
    )
    return materialize(
        token_counts.groupBy("n_tokens").agg(count("*").alias("documents"))
    )


def compute_length_profile(
    histogram: DataFrame, context_limits: Sequence[int] = ()
) -> DataFrame:
    """Add cumulative statistics to the histogram, including a row for each of `context_limits`.

    Using a row's `n_tokens` as the context limit truncates `longer_documents` and retains `truncated_tokens`
    of `total_tokens`. `quantile` is the fraction of documents within the limit, or null for an empty corpus.
    """
    limits = create_local_dataframe(
        histogram.sparkSession,
        [(limit, 0) for limit in context_limits],
        histogram.schema,
    )
    lengths = (
        histogram.union(limits)
        .groupBy("n_tokens")
        .agg(F.sum("documents").alias("documents"))
    )
    lengths = lengths.withColumn("tokens", col("n_tokens") * col("documents"))
    return with_running_totals(
        lengths, [], [desc("n_tokens")], ["documents", "tokens"]
    ).selectExpr(
        "n_tokens",
        "documents",
        "running_documents - documents AS longer_documents",
        "try_divide(total_documents - running_documents + documents, total_documents) AS quantile",
        "total_tokens - running_tokens + n_tokens * running_documents AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return the `compute_length_profile` rows for the given context limits."""
    return compute_length_profile(histogram, context_limits).filter(
        col("n_tokens").isin(*context_limits)
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest `n_tokens` that covers each `share` of documents. An empty corpus returns no rows."""
    fractions = [
        Fraction(probability).limit_denominator(10**6) for probability in probabilities
    ]
    quantile_specs = array(
        *(
            struct(*map(lit, (float(frac), frac.numerator, frac.denominator)))
            for frac in fractions
        )
    )
    rank = expr("greatest((total_documents * above + below - 1) div below, 1)")
    cumulative_count = col("total_documents") - col("longer_documents")
    candidates = compute_length_profile(histogram).select(
        "*", inline(quantile_specs).alias("share", "above", "below")
    )
    return candidates.filter(
        (cumulative_count - col("documents") < rank) & (rank <= cumulative_count)
    ).select("share", "n_tokens")
