"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.

The first stage drops null texts and texts with no letters; the second drops rows without an id and
removes duplicate rows. Null language labels are excluded from training, and a null source is treated
as its own source. Ties are broken by the smaller id. Long texts are not truncated, extra columns of any
name pass through unchanged (except `copy_no`, which the last stage overwrites), and empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quaymart.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    substring_dedup,
)
from quaymart.llm.queries import SOURCE_WEIGHTS
from quaymart.operators.sizing import materialize, temporary_materializer
from quaymart.session import get_session
from quaymart.sources.tables import read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop texts that aren't mostly in one known language."""
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 words or more from all but their first document, and recompute `n_chars`."""
    return substring_dedup.deduplicate_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; `copy_no` numbers the copies of a document."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with temporary_materializer(spark) as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
