"""Tests for URL filter rules and path templates. All sites are fictional."""

import pytest
from pyspark.sql import functions as F

from clicksieve.llm.queries import URL_RULES
from clicksieve.llm.url_filter import filter_urls
from tests.builders import make_df
from tests.llm.corpora import (
    TextGenerator,
    collect_checked_rows,
    sort_rows,
    uses_python_workers,
    add_conflicting_columns,
)

PAGES_SCHEMA = "url string, is_spam boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x=/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1#top", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://É.example.com/de/http://b",
            "É.example.com",
            "/de/http://b",
            "example.com/de/",
            "block",
        ),
        *[("http://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow")] * 2,
        ("http://planet" + "/a" * 50_000, "planet", "/a" * 50_000, None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None)),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(case[0], None) for case in cases]),
        "host",
        "verdict",
        "purity",
    )
    result_df = filter_urls(pages_df, F.col("is_spam"), URL_RULES)
    assert collect_checked_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert not uses_python_workers(result_df)


def test_templates_are_generalised_merged_and_classified(spark):
    slugs = [slug.replace(" ", "-") for slug in TextGenerator().lines(40, words=3)]
    labelled_urls = [
        *((f"http://a.example/news/{slug}", False) for slug in slugs[:20]),
        *((f"http://a.example/ads/{slug}", True) for slug in slugs[20:]),
        *(
            (f"http://a.example/{lang}/tag/p{n}.html", True)
            for lang in ("en", "fr", "de", "es")
            for n in range(3)
        ),
        *((f"http://b.example/ads/{n}", n < 2) for n in range(8)),
        ("http://c.example/lonely", True),
    ]
    expected_by_url = {
        "http://a.example/ads/unseen-offer": (
            "/ads/*",
            (20 + 2 * 13 / 34) / 22,
            "block",
        ),
        "http://a.example/news/unseen-story": ("/news/*", 2 * 33 / 34 / 22, "allow"),
        "http://a.example/fr/tag/p77.html": ("/{any}/tag/p{n}.html", 13 / 14, "block"),
        "http://b.example/ads/99/": ("/ads/{n}", 3 / 10, "allow"),
        "http://c.example/other": ("/*", 2 / 3, "allow"),
        "http://d.example/": ("/", 1 / 2, "allow"),
    }
    pages_df = make_df(
        spark, PAGES_SCHEMA, [*labelled_urls, *((url, None) for url in expected_by_url)]
    )
    result_rows = (
        filter_urls(pages_df, F.col("is_spam")).filter("is_spam IS NULL").collect()
    )
    assert {
        row.url: (row.template, pytest.approx(row.purity), row.verdict)
        for row in result_rows
    } == expected_by_url


def test_empty_table(spark):
    assert filter_urls(make_df(spark, PAGES_SCHEMA, []), F.col("is_spam")).isEmpty()
