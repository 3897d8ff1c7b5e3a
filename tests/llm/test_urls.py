"""Test URL rules on hand-written cases and character n-gram models against a Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import (
    assert_rows,
    make_df,
    get_query_plan,
    collect_dicts,
    collect_rows,
)
from tests.llm.corpus import WORDS
from tickloom.llm.queries import URL_RULES
from tickloom.llm.urls import filter_urls, create_rule_table


def make_pages_df(spark, urls: list):
    rows = [(i % 500 or None, url, "extra", "extra") for i, url in enumerate(urls)]
    return make_df(spark, rows, "page_id long, url string, host string, verdict string")


def log_likelihood(training_urls: list[str]):
    def extract_ngrams(url: str):
        padded = "\x02" * 4 + url.lower() + "\x03"
        return [
            ([padded[i - n : i] for n in range(5)], padded[i])
            for i in range(4, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for contexts, character in (
        ngram for url in training_urls for ngram in extract_ngrams(url)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1

    def mean_log_likelihood(url: str) -> float:
        total = 0.0
        for contexts, character in extract_ngrams(url):
            probability = 1 / 256
            for counts in (next_char_counts[context] for context in contexts):
                if counts.total() >= 3:
                    probability = (counts[character] + len(counts) * probability) / (
                        counts.total() + len(counts)
                    )
            total += math.log(probability)
        return total / len(extract_ngrams(url))

    return mean_log_likelihood


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        ("http://Shop.COM/A?x=/en/", "shop.com", "/A", "com/"),
        ("http://m.example.com/en/1#top", "m.example.com", "/en/1", "example.com/en/"),
        ("http://m.example.com/en/1#top", "m.example.com", "/en/1", "example.com/en/"),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?/en/", "example.com", "", None),
        ("http://É.net:80/es/😀\n", "É.net:80", "/es/😀\n", None),
        ("go?to=http://net/fr/http://b.com/", "net", "/fr/http://b.com/", "net/fr/"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rules_df = create_rule_table(
        spark, [*URL_RULES, (None, "/", "block"), ("net", "/es/", "allow")]
    )
    classified_df = filter_urls(
        make_pages_df(spark, [case[0] for case in cases]), rules_df
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(classified_df))
    assert_rows(
        classified_df.select("host", "path", "rule"), [case[1:] for case in cases]
    )
    verdicts_by_rule = {host + path: {verdict} for host, path, verdict in URL_RULES}
    for row in collect_dicts(classified_df):
        assert row["verdict"] in verdicts_by_rule.get(row["rule"], {"allow", "block"})


def test_unmatched_urls_are_classified_by_ngram_models(spark):
    rng = random.Random(1)
    spam_words = ["casino", "bonus", "pills", "win", "free", "bets"]

    def make_url(words: list[str]) -> str:
        return "http://{}-{}.org/{}/{}".format(
            *rng.choices(words, k=3), rng.randrange(99)
        )

    labels_by_url = {make_url(WORDS): "allow" for _ in range(400)}
    labels_by_url |= {make_url(spam_words): "block" for _ in range(60)}
    unseen_urls = [make_url(words) for words in (WORDS, spam_words) for _ in range(50)]
    examples_df = make_df(spark, labels_by_url.items(), "url string, verdict string")
    classified_df = filter_urls(
        make_pages_df(spark, unseen_urls), create_rule_table(spark, []), examples_df
    )
    rows = collect_dicts(classified_df.orderBy("page_id"))
    assert [row["verdict"] for row in rows] == ["allow"] * 50 + ["block"] * 50

    training_urls = [
        url
        for url in labels_by_url
        if ((xxh64_intdigest(url, 42) + 2**63) % 2**64 - 2**63) % 5
    ]
    allow_model, block_model = (
        log_likelihood([url for url in training_urls if labels_by_url[url] == verdict])
        for verdict in ("allow", "block")
    )
    expected = [block_model(url) - allow_model(url) for url in unseen_urls]
    assert [row["score"] for row in rows] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("urls", [[], ["http://a.com/", "http://b.org/"]])
def test_allows_all_urls_without_blocked_examples(spark, urls):
    classified_df = filter_urls(
        make_pages_df(spark, urls), create_rule_table(spark, URL_RULES)
    )
    assert collect_rows(classified_df.select("verdict")) == [("allow",)] * len(urls)
