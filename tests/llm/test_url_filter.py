"""Test that matching rules set the verdict and that Markov model scores match a per-character reference."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.brute_force import generate_text
from tests.support import collect_sorted_rows
from tiffin.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)

RULES = [Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/")]

# Synthetic test URLs.
GOOD_URLS = [
    f"https://{generate_text(n, 1)}.example.org/articles/{generate_text(n + 500, 1)}"
    for n in range(120)
]
BAD_URLS = [
    f"http://win{n}-casino.example.biz/bet.php?ref={n * 7919}" for n in range(120)
]


def make_urls_df(spark, urls, *extra_exprs):
    return spark.createDataFrame([(url,) for url in urls], "url string").selectExpr(
        "url", *extra_exprs
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = (
        [(url, ALLOW) for url in GOOD_URLS[:100]]
        + [(url, BLOCK) for url in BAD_URLS[:100]]
        + [(None, BLOCK), ("x", None)]
    )
    return fit_url_model(
        spark.createDataFrame(labelled_rows * 2, "url string, verdict string"), order=3
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/#://a": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "x://Éplanet/": ("Éplanet", "/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        url: tuple(rest)
        for url, *rest in apply_rules(make_urls_df(spark, expected), RULES).collect()
    } == expected


def test_log_ratio_matches_witten_bell_reference(spark, model):
    def mean_log_likelihood(training_urls, url):
        counts_by_context = defaultdict(Counter)
        for padded in (f"\2\2\2{example}\3" for example in set(training_urls)):
            for i in range(3, len(padded)):
                for order in range(4):
                    counts_by_context[padded[i - order : i]][padded[i]] += 1
        padded, total = f"\2\2\2{url.lower()}\3", 0
        for i in range(3, len(padded)):
            probability = 1 / 128
            for counts in filter(
                None, (counts_by_context[padded[i - order : i]] for order in range(4))
            ):
                probability = (counts[padded[i]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total / (len(url) + 1)

    for url, log_ratio in collect_sorted_rows(
        score_urls(
            make_urls_df(spark, [GOOD_URLS[-1], BAD_URLS[0], "É🙂\n", "a"]), model
        ),
        "url",
        "log_ratio",
    ):
        assert log_ratio == pytest.approx(
            mean_log_likelihood(BAD_URLS[:100], url)
            - mean_log_likelihood(GOOD_URLS[:100], url)
        )


def test_classifies_unseen_urls_with_high_confidence(spark, model):
    probabilities = dict(
        collect_sorted_rows(
            score_urls(make_urls_df(spark, GOOD_URLS[100:] + BAD_URLS[100:]), model),
            "url",
            "block_probability",
        )
    )
    assert (
        max(map(probabilities.get, GOOD_URLS[100:])) < 0.05
        and min(map(probabilities.get, BAD_URLS[100:])) > 0.95
    )


def test_handles_edge_case_rows(spark):
    long_url = "http://a.net/" + "é" * 200_000
    urls_df = make_urls_df(
        spark,
        [None, "", long_url, long_url],
        "1 as verdict",
        "2 as log_ratio",
        "3 as gram",
        "4 as url_key",
    )
    actual = collect_sorted_rows(
        filter_urls(urls_df, RULES).selectExpr(
            "verdict", "log_ratio is null", "gram", "url_key"
        )
    )
    assert actual == [(ALLOW, True, 3, 4)] * 2 + [(BLOCK, False, 3, 4)] * 2


def test_handles_empty_rules_and_empty_input(spark):
    assert collect_sorted_rows(
        filter_urls(make_urls_df(spark, BAD_URLS[:1]), []),
        "verdict",
        "block_probability",
    ) == [(ALLOW, 0.5)]
    assert filter_urls(make_urls_df(spark, []), RULES).isEmpty()
