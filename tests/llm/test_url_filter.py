"""Tests for URL parsing, rule precedence and model predictions."""

import random

from eventledger.llm.url_filter import UrlModel, UrlRule, apply_rules, filter_urls
from tests.llm.samples import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, rows, table

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "ab.org", "/"),
    UrlRule("block", "org", "/xyz"),
]


def test_longest_rule_matching_host_and_path_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.NET/en/Page?q=/x#y",
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://planet/", "planet", "/", None, None),
        ("https://net/", "net", "/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, None),
        ("https://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("https://ab.org/xyz", "ab.org", "/xyz", "org/xyz", "block"),
        ("x://É\n.net/a://b", "É\n.net", "/a://b", "net/", "block"),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_same_rows(
        apply_rules(table(spark, expected, "url string"), RULES).collect(), expected
    )


def test_model_classifies_unseen_urls_without_python_workers_or_shuffles(spark):
    rng = random.Random(3)

    def generate_labelled_url(blocked: bool) -> tuple:
        topic = rng.choice(
            ["casino", "pills", "jackpot"]
            if blocked
            else ["library", "garden", "museum"]
        )
        host, path = rng.sample(
            [f"{topic}{rng.randrange(999)}", f"site{rng.randrange(999)}"], 2
        )
        return f"https://{host}.example/{path}", blocked

    train_rows, test_rows = (
        [generate_labelled_url(n % 2 == 0) for n in range(200)] for _ in range(2)
    )
    model = UrlModel.fit(
        table(
            spark,
            [*train_rows, (None, True), ("x", None)],
            "url string, blocked boolean",
        )
    )
    classified_df = filter_urls(
        table(spark, test_rows, "url string, blocked boolean"), model, RULES
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 196

    rule_matched_df = filter_urls(
        spark.range(1).selectExpr("'https://casino.example.net/en/' || id AS url"),
        model,
        RULES,
    )
    assert rows(rule_matched_df.selectExpr("verdict", "block_score > 0.5")) == [
        ("allow", True)
    ]
    assert not any(
        operator in executed_plan(rule_matched_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_handles_edge_case_urls_empty_tables_and_conflicting_columns(spark):
    pages_df = table(
        spark, [(None,), ("",), ("http://a.example/" + "é" * 200_000,)], "url string"
    )
    model = UrlModel.fit(table(spark, [], "url string, blocked boolean"))
    classified_df = filter_urls(
        with_conflicting_columns(pages_df, "HOST", "path", "Rule", "verdict", "label"),
        model,
        RULES,
    )
    assert (
        rows(classified_df, "rule", "verdict", "block_score")
        == [(None, "allow", 0.5)] * 3
    )
    assert_columns_preserved(classified_df, "label")
    assert filter_urls(pages_df.limit(0), model).count() == 0
