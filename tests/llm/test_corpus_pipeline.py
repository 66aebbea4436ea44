import corpus_pipeline
from quaymart.operators.sizing import materialize
from quaymart.sources.tables import create_local_dataframe, read_table, table_path
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, add_unrelated_columns

QUESTION = generate_words(100, 20)
PASSAGE = generate_words(101, 70)
ARTICLE = generate_words(102, 300)


def write_documents(spark, data_dir, rows):
    text_rows = [
        (doc_id, words and " ".join(words), lang, source)
        for doc_id, words, lang, source in rows
    ]
    documents = create_local_dataframe(
        spark, [(*row, row[1] and len(row[1])) for row in text_rows], DOCUMENTS_SCHEMA
    )
    add_unrelated_columns(documents, "id", "key", "score", "row").write.parquet(
        table_path(data_dir, "documents")
    )
    benchmark = create_local_dataframe(
        spark, [(1, " ".join(QUESTION))], "item_id long, text string"
    )
    benchmark.write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_documents(
        spark,
        tmp_path,
        [
            (1, ARTICLE + PASSAGE, "xx", "a"),
            (1, ARTICLE + PASSAGE, "xx", "a"),
            (2, None, "xx", "a"),
            (3, ["12", "34"], None, "a"),
            (4, ["edited", *ARTICLE[1:], *PASSAGE], "xx", "b"),
            (5, generate_words(5, 200) + PASSAGE, None, None),
            (6, generate_words(6, 100) + QUESTION, "xx", "b"),
            (7, generate_words(7, 100_000), "xx", "b"),
            (None, generate_words(8, 30), "xx", "b"),
        ],
    )
    stage_df = documents = read_table(spark, data_dir, "documents")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, data_dir))
        assert stage_df.dtypes == documents.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 4, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 5, 7],
    ]
    remaining_text = " ".join(generate_words(5, 200)) + " "
    assert collect_sorted_rows(stage_df.filter("doc_id = 5"), "text", "n_chars") == [
        (remaining_text, len(remaining_text))
    ]

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(mixed_df, "doc_id", "copy_no") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (5, 1),
        (5, 2),
        (5, 3),
        (7, 1),
    ]
    assert_same_rows(mixed_df.filter("copy_no = 1").drop("copy_no"), stage_df)


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
