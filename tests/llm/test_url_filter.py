"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from celltally.llm.queries import URL_RULES, get_url_verdicts
from celltally.llm.tables import read_corpus_table
from celltally.llm.url_filter import UrlRule, Vocabulary, classify_urls
from tests.compare import assert_rows_equal
from tests.llm.corpus import table

CASES = [
    (
        "http://A.Example.NET/en/X?q#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    (
        "http://example.net/en/casino",
        "example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net:80/a", "example.net:80", "/a", None, "allow"),
    ("http://x.org?/fr/", "x.org", "", None, "allow"),
    ("a?b://\u00c9X.org/fr/\n://c", "\u00c9x.org", "/fr/\n://c", "org/fr/", "allow"),
    ("http://x.com/%43asino2", "x.com", "/%43asino2", None, "block"),
    (
        "http://sussex.com/specialist-uploads",
        "sussex.com",
        "/specialist-uploads",
        None,
        "allow",
    ),
    ("http://x.com/poker/poker?poker", "x.com", "/poker/poker", None, "allow"),
    ("http://free-poker.com/", "free-poker.com", "/", None, "block"),
    ("http://x.com/buy-cheap", "x.com", "/buy-cheap", None, "allow"),
    ("http://x.com/buy-cheap#win", "x.com", "/buy-cheap", None, "block"),
    (f"http://x.com/?{'a' * 3_000_000}-xxx", "x.com", "/", None, "block"),
    ("casino.net/", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_vocabulary(spark):
    pages = table(spark, "url string", CASES).withColumns(
        {name: lit(0) for name in ("host", "hits", "page")}
    )
    assert_rows_equal(
        classify_urls(pages, URL_RULES).select(
            "page.url", "host", "path", "rule", "verdict"
        ),
        CASES,
    )
    assert classify_urls(table(spark, "url string", [])).count() == 0


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/ab")]
    verdicts = classify_urls(table(spark, "url string", [("x://a.org/abc",)]), rules)
    assert_rows_equal(verdicts.select("rule", "verdict"), [("org/ab", "block")])


def test_automaton_matches_per_term_regex_search():
    rng = random.Random(0)
    vocabulary = Vocabulary(["aba"], {"a": 1, "ab": 0.5, "b-a": 2, "bab": 2})
    urls = [
        "".join(rng.choices("aab-1\u00e9", k=rng.randrange(12))) for _ in range(3000)
    ]
    for url, hits in zip(urls, vocabulary.find(pa.array(urls)).to_pylist()):
        expected = {
            term
            for term in ("aba", *vocabulary.soft)
            if re.search(rf"(?<![^-1]){term}(?![^-1])", url)
        }
        assert {*hits["strict_terms"], *hits["soft_terms"]} == expected
        assert hits["weight"] == sum(vocabulary.soft.get(term, 0) for term in expected)


def test_rejects_soft_term_weight_reaching_soft_limit():
    with pytest.raises(ValueError, match="less than soft_limit"):
        Vocabulary(soft={"bet": 3.0})


def test_every_page_gets_a_verdict(spark, data_dir):
    verdict_counts = dict(
        get_url_verdicts(spark, data_dir).groupBy("verdict").count().collect()
    )
    assert verdict_counts.keys() == {"allow", "block"}
    assert (
        sum(verdict_counts.values())
        == read_corpus_table(spark, data_dir, "pages").count()
    )
