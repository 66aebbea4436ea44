"""Entry points that run the corpus operators with production settings, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from quaymart.llm import (
    decontamination,
    jaccard_join,
    language_id,
    license_scan,
    mixing,
    nearest_neighbours,
    substring_dedup,
    token_counts,
    url_filter,
    vector_index,
)
from quaymart.llm.license_templates import BASE_PHRASES, TEMPLATES
from quaymart.sources.tables import create_local_dataframe, read_table

CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(documents, benchmark)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    config = jaccard_join.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard_join.find_similarity_groups(
        read_table(spark, data_dir, "documents"), config
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, the positions of the three base phrases, and its highest span similarity."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    scanned = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(*map(TEMPLATES.index, BASE_PHRASES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact histogram of token lengths, with the quantile and the truncated total at each length."""
    documents = read_table(spark, data_dir, "documents")
    histogram = token_counts.compute_length_histogram(
        documents, token_counts.get_default_vocabulary_path()
    )
    return token_counts.compute_length_profile(histogram, CONTEXT_LIMITS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that also appear in an earlier document."""
    return substring_dedup.compute_passage_removals(
        read_table(spark, data_dir, "documents")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = vector_index.build_index(embeddings)
    return nearest_neighbours.search(
        index, embeddings.filter(col("vec_id") % 20 == 0), count=20
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = language_id.identify_languages(
        documents, language_id.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its template's thin-content rate."""
    rules = create_local_dataframe(spark, URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.is_thin_content(col("html")),
        rules,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to sample for a corpus-sized mix with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
