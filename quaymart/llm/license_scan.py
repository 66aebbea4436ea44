"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Word trigrams are joined by hash to their offsets in the templates. Each hit votes for a diagonal:
its position in the text minus its offset in the template. A verbatim copy puts all its votes on one
diagonal, while an edited copy spreads them over a few neighbouring diagonals, which are merged.
Each merged span is then verified by its word-level edit distance to the template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from quaymart.llm.license_templates import TEMPLATES, LicenseTemplate
from quaymart.llm.steps import text_key
from quaymart.operators.joins import aggregate_per_key
from quaymart.operators.reshape import filter_without_pushdown
from quaymart.operators.sizing import materialize
from quaymart.sources.tables import create_local_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3

_GRAM_COLUMNS = [f"word_{i}" for i in range(GRAM_WORDS)]
# For word-level edit distance, each template word is encoded as one character, starting at this code point.
_FIRST_LETTER, _OTHER_WORD = 0x100, "?"


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the verified license `spans`, sorted by position, for each row.

    Each span has `first_word` (zero-based), `n_words`, its `template` index, `label` and `similarity`.
    Every occurrence of an exact phrase is a span. When notices overlap, such as two versions of one
    license, the one with the most matching words is kept, with ties broken by template order.

    Text is split on ASCII whitespace and punctuation with ASCII case folding. Null texts are treated
    as empty, and texts are never truncated. Duplicate rows and null ids are scanned like any other
    row, empty input returns no rows, and no other columns are read.
    """
    encoded_templates, ngrams = _build_template_tables(
        documents.sparkSession, templates
    )
    hits = materialize(
        _match_ngrams(
            documents,
            ngrams,
            sorted({min(len(_tokenize(t.text)), GRAM_WORDS) for t in templates}),
        )
    )
    spans = _resolve_overlaps(
        _verify_spans(
            _merge_diagonals(hits.dropna(subset="template"), encoded_templates)
        )
    )
    span = struct("first_word", "n_words", "template", "label", "similarity")
    spans_by_key = aggregate_per_key(spans, "key", spans=sort_array(collect_list(span)))
    docs_with_spans = hits.filter(isnull("template")).join(spans_by_key, "key", "left")
    return docs_with_spans.select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, DataFrame]:
    """Build the template and n-gram lookup tables. Spark knows their sizes and broadcasts them if small enough."""
    template_rows, ngram_rows = [], []
    for template_id, template in enumerate(templates):
        if not (words := _tokenize(template.text)):
            raise ValueError(f"A template for {template.label} has no words")
        word_to_char = {
            word: chr(_FIRST_LETTER + i) for i, word in enumerate(dict.fromkeys(words))
        }
        width = min(len(words), GRAM_WORDS)
        template_rows.append(
            (
                template_id,
                template.label,
                template.min_similarity,
                width,
                "".join(map(word_to_char.get, words)),
            )
        )
        ngrams = [
            tuple(words[offset : offset + width])
            for offset in range(len(words) - width + 1)
        ]
        counts, padding = Counter(ngrams), [None] * (GRAM_WORDS - width)
        ngram_rows += [
            (template_id, offset, counts[ngram] == 1, width, *ngram, *padding)
            for offset, ngram in enumerate(ngrams)
        ]
    word_schema = ", ".join(f"{name} string" for name in _GRAM_COLUMNS)
    return (
        create_local_dataframe(
            spark,
            template_rows,
            "template int, label string, min_similarity double, width int, spelling string",
        ),
        create_local_dataframe(
            spark,
            ngram_rows,
            f"template int, offset int, is_unique boolean, width int, {word_schema}",
        ),
    )


def _match_ngrams(
    documents: DataFrame, ngrams: DataFrame, widths: list[int]
) -> DataFrame:
    """Return all n-gram hits plus one null-template row per document, so a single scan provides both."""
    lowered = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowered, lit(WORD_PATTERN), 0)
    tokenized = documents.select(
        "doc_id", text_key(col("text")).alias("key"), words.alias("words")
    )
    shifted = (
        F.slice("words", i + 1, size("words")).alias(name)
        for i, name in enumerate(_GRAM_COLUMNS)
    )
    doc_ngrams = tokenized.withColumn("n_words", size("words").cast("long")).select(
        "doc_id",
        "key",
        "n_words",
        posexplode_outer(arrays_zip(*shifted)).alias("position", "run"),
    )
    ngram_widths = when(col("position") > 0, lit(widths)).otherwise(lit([0, *widths]))
    doc_ngrams = doc_ngrams.withColumn("run_width", explode(ngram_widths))

    ngram_words = [
        when(col("run_width") > i, col("run")[name])
        for i, name in enumerate(_GRAM_COLUMNS)
    ]
    words_match = struct("run_width", *ngram_words).cast(
        ngrams.select("width", *_GRAM_COLUMNS).schema
    ) == struct("width", *_GRAM_COLUMNS)
    joined = doc_ngrams.join(
        ngrams,
        xxhash64("run_width", *ngram_words) == xxhash64("width", *_GRAM_COLUMNS),
        "left",
    )
    hits = joined.filter(
        (col("run_width") == 0) | (isnotnull("template") & words_match)
    )
    return hits.select(
        "doc_id", "key", "n_words", "position", "template", "offset", "is_unique"
    )


def _merge_diagonals(hits: DataFrame, encoded_templates: DataFrame) -> DataFrame:
    """Merge diagonals within the template's edit budget into bands and collect their sorted `votes`.

    An n-gram that repeats in its template also votes for spurious diagonals, so each diagonal needs
    at least one vote from a unique n-gram.
    """
    diagonals = (
        hits.groupBy(
            "key", "template", (col("position") - col("offset")).alias("diagonal")
        )
        .agg(
            collect_set(struct("position", "offset")).alias("votes"),
            bool_or("is_unique").alias("is_sure"),
        )
        .filter("is_sure")
        .join(encoded_templates, "template")
    )
    by_diagonal = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(by_diagonal)
    return (
        diagonals.withColumn(
            "is_apart", gap > length("spelling") * (1 / col("min_similarity") - 1)
        )
        .withColumn("band", count_if("is_apart").over(by_diagonal))
        .groupBy("key", *encoded_templates.columns, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Keep spans whose edit similarity to the template reaches `min_similarity`.

    Each span is encoded from its votes, with `_OTHER_WORD` for words that no vote covers.
    """

    def extend_span(span, vote):
        gap = vote["position"] - col("first_word") - length(span)
        overlap = greatest(-gap, lit(0))
        encoded_words = substr(
            "spelling", vote["offset"] + overlap + 1, col("width") - overlap
        )
        return concat(span, repeat(lit(_OTHER_WORD), gap), encoded_words)

    # Skip encoding bands that have too few votes or are too long to fit the edit budget.
    positions = col("votes.position")
    template_length = length("spelling")
    can_match = (
        size(positions) * col("width") >= col("min_similarity") * template_length
    ) & (
        (array_max(positions) - positions[0]) * col("min_similarity") < template_length
    )
    spans = (
        filter_without_pushdown(bands, can_match)
        .withColumn("first_word", positions[0].cast("long"))
        .withColumn("span", aggregate("votes", lit(""), extend_span))
        .withColumn("n_words", length("span").cast("long"))
        .withColumn("edits", levenshtein("span", "spelling"))
        .withColumn(
            "similarity", 1 - col("edits") / greatest("n_words", length("spelling"))
        )
    )
    return filter_without_pushdown(
        spans, col("similarity") >= col("min_similarity") - 1e-9
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    is_notice = col("min_similarity") < 1
    by_position = Window.partitionBy("key").orderBy("first_word", "template")
    notice_end = when(is_notice, col("first_word") + col("n_words"))
    max_previous_end = F.max(notice_end).over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_score = least("n_words", length("spelling")) - col("edits")
    by_score = Window.partitionBy("key", "place", is_notice).orderBy(
        desc(match_score), "template"
    )
    return (
        spans.withColumn("is_apart", col("first_word") >= max_previous_end)
        .withColumn("place", count_if("is_apart").over(by_position))
        .withColumn("rank", row_number().over(by_score))
        .filter(~is_notice | (col("rank") == 1))
    )
