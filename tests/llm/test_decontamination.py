import re

from quaymart.llm import queries
from quaymart.llm.decontamination import detect_contamination, decontaminate
from quaymart.llm.templates import LITERAL, NAME, NUMBER, UNIT, extract_templates
from quaymart.sources.tables import create_local_dataframe, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_words, create_texts_df, add_unrelated_columns

# Synthetic test question with fictional names.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} pears from {}. If {} then walks the same {} {} home, "
    "how far has the basket been carried?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", 12, "Mary Ann", "Tom", 3, "miles"
)


def items(spark, *rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def test_infers_slot_types():
    *_, template = extract_templates(
        ["The dog of Mary Ann ate 1,250.5 g in twenty five minutes, m'lord.", "kg"]
    )
    assert template.kinds.tolist() == [
        LITERAL,
        LITERAL,
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        LITERAL,
    ]
    assert template.bounds.tolist() == [0, 12, 13]


def test_reparameterised_questions_match_only_with_consistent_slots(spark, either_size):
    variants = [
        (ORIGINAL_QUESTION, "verbatim"),
        (ORIGINAL_QUESTION.upper().replace(" ", " \n"), "verbatim"),
        (" ".join(ORIGINAL_QUESTION.split()[:14]), "verbatim"),
        (ORIGINAL_QUESTION.replace("pears", "ripe pears"), "verbatim"),
        (
            QUESTION_TEMPLATE.format(
                "Ayumi", 7.5, "km", "nine", "Bo", "Ayumi", 7.5, "km"
            ),
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format(
                "tom", 4, "yards", 5, "mary ann", "tom", 4, "yards"
            ),
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format("Ayumi", 7, "km", 9, "Bo", "Chidi", 2, "yards"),
            None,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[:10]), None),
    ]
    rows = [
        (doc_id, [*generate_words(doc_id, 40), text, *generate_words(50 + doc_id, 40)])
        for doc_id, (text, _) in enumerate(variants)
    ]
    actual = detect_contamination(
        create_texts_df(spark, rows),
        items(spark, (7, ORIGINAL_QUESTION), (8, " ".join(generate_words(99, 30)))),
    )
    expected = [
        (doc_id, bool(match_type), match_type, match_type and 7)
        for doc_id, (_, match_type) in enumerate(variants)
    ]
    assert (
        collect_sorted_rows(actual, "doc_id", "contaminated", "match", "item_id")
        == expected
    )


def test_name_substitutions_must_be_one_to_one(spark):
    template = "{} is taller than {}, but {} is not as old as {}, so which of them can {} see first?"
    substitutions = [
        ("Ida", "Lev", "Ida", "Uma", "Lev"),
        ("Bo", "Bo", "Bo", "Bo", "Bo"),
        ("Ida", "Lev", "Uma", "Kai", "Lev"),
    ]
    benchmark = items(spark, (1, template.format("Ann", "Ben", "Ann", "Cy", "Ben")))
    clean_df = decontaminate(
        create_texts_df(
            spark, enumerate(template.format(*names) for names in substitutions)
        ),
        benchmark,
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,)]


def test_consecutive_slots_match_when_anchored_by_literals(spark, either_size):
    # The question and its numbers are synthetic.
    prefix = "What is the total weight of"
    substituted_values = "13 g, 15 g, 18 g, 12 g, 19 g, 14 g, 17 g, 16 g?"
    benchmark = items(
        spark, (1, f"{prefix} 3 kg, 5 kg, 8 kg, 2 kg, 9 kg, 4 kg, 7 kg, 6 kg?")
    )
    texts = [
        [*generate_words(1, 20), prefix, substituted_values, *generate_words(2, 20)],
        [prefix, "13 g, 15 lb, 18 oz, 12 mg, 19 g, 14 lb, 17 oz, 16 mg?"],
        [*generate_words(1, 20), substituted_values],
        [prefix, "1 g, 2 g, 3 g", *generate_words(2, 20), substituted_values],
    ]
    contaminated_df = detect_contamination(
        create_texts_df(spark, enumerate(texts)), benchmark
    ).filter("contaminated")
    assert collect_sorted_rows(
        contaminated_df, "doc_id", "match", "coverage", "changed_slots"
    ) == [(0, "reparameterised", 1.0, 16)]


def test_query_matches_13_gram_overlap_reference(spark, medium_dir):
    def get_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            get_ngrams(row.text)
            for row in read_table(spark, medium_dir, "benchmark").collect()
        )
    )
    documents = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, bool(get_ngrams(text) & benchmark_ngrams))
        for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_edge_case_rows(spark, either_size):
    short_text = "which große river flows north"
    cjk_text = "这条河向哪个方向流入大海"
    benchmark = items(
        spark,
        (2, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, short_text),
        (3, None),
        (4, ""),
        (5, "no"),
        (6, cjk_text),
    )
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, ORIGINAL_QUESTION),
        (None, "no"),
        (3, [*generate_words(1, 150_000), ORIGINAL_QUESTION, short_text]),
    ]
    rows += [
        (4, short_text.upper()),
        (5, "which große river"),
        (6, "flows north"),
        (7, f"请问{cjk_text}呢"),
    ]
    documents = add_unrelated_columns(
        create_texts_df(spark, rows), "key", "item_id", "match"
    ).coalesce(1)
    contaminated_df = detect_contamination(
        documents, add_unrelated_columns(benchmark, "key", "doc_id")
    ).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id", "n_items", "item_id") == [
        (None, 1, 1),
        (3, 2, None),
        (4, 1, None),
        (7, 1, 6),
    ]
    clean_df = decontaminate(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (2,),
        (5,),
        (6,),
    ]


def test_empty_tables(spark):
    assert (
        detect_contamination(
            create_texts_df(spark, []), items(spark, (1, ORIGINAL_QUESTION))
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_texts_df(spark, [(1, ORIGINAL_QUESTION), (2, None)]), items(spark)
        ).count()
        == 2
    )
