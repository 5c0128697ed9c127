"""Tests for rule-based and classifier-based URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from libgauge.llm.queries import URL_RULES, compute_url_verdicts
from libgauge.llm.url_filter import UrlRule, classify_urls, train_url_classifier
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_records

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. About 20% are blocked and have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        parts = [rng.choice(["news", "library", "garden", "recipes"]) for _ in range(2)]
        if blocked := rng.random() < 0.2:
            parts[rng.randrange(2)] = rng.choice(["casino", "cheap-pills", "jackpot"])
        rows.append(
            (
                f"https://{parts[0]}{rng.randrange(999)}.example.com/{parts[1]}/{rng.random()}",
                blocked,
            )
        )
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    return train_url_classifier(
        make_df(
            spark,
            LABELLED,
            generate_labeled_urls(1, 1_000) + [(None, True), ("http://a", None)],
        )
    )


def judged(spark, classifier, urls, rules=URL_RULES) -> list[dict]:
    return collect_records(
        classify_urls(
            make_df(spark, PAGES, list(enumerate(urls))), classifier, rules
        ).orderBy("page_id")
    )


def test_classifier_accuracy_on_held_out_urls(spark, classifier):
    urls, labels = zip(*generate_labeled_urls(2, 500))
    predictions = [
        row["verdict"] == "block" for row in judged(spark, classifier, urls, rules=())
    ]
    assert (
        sum(prediction == label for prediction, label in zip(predictions, labels))
        >= 490
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, classifier):
    expected = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://news.example.com/de/a\nb": (
            "news.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/http://x.net/": ("É.org", "/fr/http://x.net/", "org/fr/", "allow"),
    }
    rows = judged(spark, classifier, expected)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(expected.values())


def test_edge_case_urls_fall_back_to_classifier(spark, classifier):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.net/": ("", ""),
        "http://a.net": ("a.net", ""),
        "http://a.net?x=/": ("a.net", ""),
        "http://a.net:80/": ("a.net:80", "/"),
        "http://planet/": ("planet", "/"),
        "http://a.com/" + "casino/" * 60_000: ("a.com", "/" + "casino/" * 60_000),
    }
    rows = judged(spark, classifier, [*expected, None])
    assert [(row["host"], row["path"]) for row in rows] == [
        *expected.values(),
        ("", ""),
    ]
    assert all(
        row["rule"] is None
        and (row["verdict"] == "block") == (row["block_chance"] > 0.5)
        for row in rows
    )
    assert (
        rows[-2]["verdict"] == "block"
        and rows[0]["block_chance"] == rows[-1]["block_chance"]
    )


def test_first_rule_takes_precedence_on_length_tie(spark, classifier):
    rules = [UrlRule("block", "com", "/ab"), UrlRule("allow", "a.com", "/")]
    assert judged(spark, classifier, ["http://a.com/abc"], rules)[0]["rule"] == "com/ab"


@pytest.mark.parametrize(
    "labelled, verdict", [([], "allow"), ([("http://a.com/", True)], "block")]
)
def test_handles_empty_or_single_class_training_data(spark, labelled, verdict):
    pages_df = make_df(spark, PAGES, [(None, "http://a.com/")] * 2)
    assert collect_multiset(
        compute_url_verdicts(pages_df, make_df(spark, LABELLED, labelled)),
        "page_id",
        "verdict",
    ) == {(None, verdict): 2}


def test_handles_empty_input_and_extra_columns_without_shuffle(spark, classifier):
    pages_df = make_df(spark, PAGES, [(1, "http://a.net/")])
    assert classify_urls(pages_df.limit(0), classifier).count() == 0
    result_df = classify_urls(
        with_conflicting_columns(pages_df.withColumn("host", lit(7))),
        classifier,
        URL_RULES,
    )
    assert "Exchange" not in get_physical_plan(result_df) and collect_multiset(
        result_df, "host", "verdict"
    ) == {("a.net", "block"): 1}
    assert_conflicting_columns_preserved(result_df)
