"""Tests for URL rules, and for the character n-gram models against a pure-Python reference. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.frames import hash_bucket
from ledgerloom.llm.queries import URL_RULES, url_verdicts
from ledgerloom.llm.url_filter import fit_url_model, classify_urls
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows


def make_pages_df(spark, urls):
    df = create_dataframe(spark, enumerate(urls), "page_id long, url string")
    return df.withColumns(
        {name: lit(name) for name in ("host", "rule", "text", "accepted", "url_key")}
    )


def generate_urls(seed: int, accepted: bool, count: int) -> list[str]:
    rng = random.Random(seed)
    words = (
        "library science museum history garden"
        if accepted
        else "casino bonus jackpot pills winner"
    ).split()
    return [
        "https://{}-{}.test/{}/{}".format(*rng.choices(words, k=4))
        for _ in range(count)
    ]


def mean_log_probability(url: str, training_urls: set[str], order: int) -> float:
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    log_probs = []
    for context, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    matched = {
        "http://A.Example.NET/en/X?q#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://org/fr/é\n😀?u=http://a.net/": ("org", "/fr/é\n😀", "org/fr/", "allow"),
        "://É.example.com/de/"
        + "x"
        * 50_000: ("É.example.com", "/de/" + "x" * 50_000, "example.com/de/", "block"),
    }
    unmatched = {
        "http://example.net": ("example.net", ""),
        "http://example.net?/en/": ("example.net", ""),
        "http://example.net:80/en/": ("example.net:80", "/en/"),
        "http://planet/": ("planet", "/"),
        "example.net/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    pages_df = make_pages_df(spark, [*matched, *unmatched])
    actual = rows(classify_urls(pages_df.union(pages_df), URL_RULES))
    assert actual[::2] == actual[1::2]
    assert [row[1:5] for row in actual[::2][: len(matched)]] == list(matched.values())
    assert [row[1:4] for row in actual[::2][len(matched) :]] == [
        (*parts, None) for parts in unmatched.values()
    ]
    assert {row[4] for row in actual} == {"allow", "block"}


def test_model_matches_witten_bell_reference_and_classifies_unseen_urls(spark):
    labelled = [
        (url, accepted)
        for accepted in (True, False)
        for url in generate_urls(1, accepted, 80)
    ]
    examples_df = create_dataframe(
        spark, [*labelled, *labelled, ("ignored", None)], "url string, accepted boolean"
    )
    model = fit_url_model(examples_df, order=3)

    training_rows = rows(examples_df.filter(hash_bucket(5, "url") != 0))
    test_url = "https://garden-casino.test/ü"
    accepted, rejected = (
        {url for url, label in training_rows if label is target}
        for target in (True, False)
    )
    expected = mean_log_probability(test_url, accepted, 3) - mean_log_probability(
        test_url, rejected, 3
    )
    assert model.log_ratios(
        make_pages_df(spark, [test_url])
    ).first().log_ratio == pytest.approx(expected, abs=1e-4)

    unseen_urls = [
        f"{url}/7"
        for accepted in (True, False)
        for url in generate_urls(2, accepted, 30)
    ]
    verdicts = rows(
        classify_urls(make_pages_df(spark, unseen_urls), [], model),
        "page_id",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == ["allow"] * 30 + ["block"] * 30


def test_defaults_to_allow_without_training_examples(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).isEmpty()
    null_id_df = create_dataframe(
        spark, [(None, "http://a.test/")], "page_id long, url string"
    )
    assert rows(classify_urls(null_id_df, URL_RULES)) == [
        (None, "a.test", "/", None, "allow", 0.5)
    ]


def test_model_predictions_agree_with_rules_on_sample(spark, data_dir):
    matched = rows(
        url_verdicts(spark, str(data_dir / "sf0.1")).filter("rule IS NOT NULL"),
        "verdict",
        "allow_probability",
    )
    assert sum(
        (verdict == "allow") == (probability >= 0.5) for verdict, probability in matched
    ) > 0.97 * len(matched)
