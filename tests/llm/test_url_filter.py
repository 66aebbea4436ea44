"""Tests for URL filtering. All hosts and pages are synthetic."""

import pytest
from pyspark.sql.functions import col, isnotnull, when

from quaymart.llm import queries
from quaymart.llm.url_filter import RULES_SCHEMA, is_thin_content, classify_urls
from quaymart.sources.tables import create_local_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_words, add_unrelated_columns
from tests.samples import run_reference_sql


def run_url_filter(spark, rows, rules=()):
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, spam boolean"
    )
    pages_df = add_unrelated_columns(pages_df, "host", "path", "bad", "verdict")
    return classify_urls(
        pages_df, col("spam"), create_local_dataframe(spark, rules, RULES_SCHEMA)
    )


def test_rule_verdicts_match_reference_sql(spark, medium_dir):
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    result_df = queries.url_verdicts(spark, medium_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_rows(result_df, run_reference_sql(medium_dir, "url_rule_matches"))


def test_templates_are_generalised_merged_and_classified(spark, as_if_large):
    labelled = [
        (f"/{kind}/{n}", kind in ("tag", "search"))
        for kind in ("tag", "search")
        for n in range(20)
    ]
    labelled += [
        (f"/user/{name}/{tab}", tab == "likes")
        for name in generate_words(1, 30)
        for tab in ("likes", "posts")
    ]
    labelled += [(f"/file/{n:011d}af.pdf", False) for n in range(10)] + [
        ("/once/upon/a/time", True)
    ]
    unlabelled = [
        "/tag/999",
        "/user/new/likes",
        "/user/new/posts",
        "/file/0123456789abc.pdf",
        "/search/70",
    ]
    rows = [(0, f"https://shop.test{path}", is_spam) for path, is_spam in labelled]
    rows += [(0, "https://shop.test/once/upon/a/time?again", True)] * 50
    rows += [
        (page_id, f"https://shop.test{path}", None)
        for page_id, path in enumerate(unlabelled, start=1)
    ]
    rows += [
        (6, "https://shop.test/once/upon/a/time", None),
        (7, "https://other.test/tag/1", None),
    ]
    actual = collect_sorted_rows(
        run_url_filter(spark, rows, [("test", "/search/7", "allow")])
        .filter("page_id > 0")
        .drop("host", "path")
    )
    assert [row[1:4] for row in actual] == [
        (None, "block", "/*/{n}"),
        (None, "block", "/user/*/likes"),
        (None, "allow", "/user/*/posts"),
        (None, "allow", "/file/{id}.pdf"),
        ("test/search/7", "allow", "/*/{n}"),
        (None, "allow", "/*/*/*/*"),
        (None, "allow", "/*/*"),
    ]
    assert actual[0][4] == pytest.approx(
        (40 + 4 * (71 + 4 * 0.1) / (111 + 4)) / (40 + 4)
    )


def test_edge_case_rows(spark):
    deep_path = "/a" * 50_000
    urls = [
        None,
        "",
        "no.scheme/es/",
        "http://EXAMPLE.org/es/É?x=/#",
        "x://notexample.org/es/",
        "http://org",
        "://#/a",
    ]
    urls += ["http://a.com?u=http://b.com/de/", f"http://a.com/de{deep_path}"]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[3], None),
        (3, urls[3], None),
    ]
    blocked = ("example.org", "/es/É", "example.org/es/", "block")
    assert collect_sorted_rows(
        run_url_filter(spark, rows, queries.URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    ) == [
        (None, *blocked),
        *((page_id, "", "", None, "allow") for page_id in range(3)),
        *[(3, *blocked)] * 2,
        (4, "notexample.org", "/es/", "org/", "allow"),
        (5, "org", "", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "a.com", "", None, "allow"),
        (8, "a.com", f"/de{deep_path}", "com/de/", "block"),
    ]


def test_flags_pages_with_few_visible_words_as_thin_content(spark):
    pages = [
        "<p>one two, três.</p>",
        "<script>a b c d</script><p>x$$$ y%%% one</p>",
        None,
    ]
    labels_df = create_local_dataframe(
        spark, enumerate(pages), "id long, html string"
    ).select("id", is_thin_content(col("html"), 3))
    assert collect_sorted_rows(labels_df) == [(0, False), (1, True), (2, None)]


def test_empty_table(spark):
    assert run_url_filter(spark, []).collect() == []
