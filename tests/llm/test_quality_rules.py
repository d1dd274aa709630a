"""Tests for the quality rules: counts against a pure-Python reference, and verdicts against labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.quality_rules import (
    QualityRules,
    filter_by_quality_rules,
    fit_log_ratios,
    fit_log_ratios_within,
    evaluate_quality_rules,
)
from ledgerloom.llm.queries import read_table, rule_verdicts
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    generate_junk_text,
    edge_case_rows,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    input_rows = edge_case_rows() + [
        (n, "".join(rng.choices("aAb \n|", k=rng.randrange(400)))) for n in range(200)
    ]
    input_rows += [
        (n, " ".join(map(str, [*range(15), *range(n)][::-1] + [*range(3)])))
        for n in range(30, 60)
    ]
    result_df = evaluate_quality_rules(
        make_documents_df(spark, input_rows), QualityRules([0.0])
    )
    assert Counter(rows(result_df, *COUNT_COLUMNS)) == Counter(
        compute_expected_counts(*row) for row in input_rows
    )
    assert all(
        failed != kept for failed, kept in rows(result_df, "base_failed", "kept")
    )


def test_log_ratio_is_mean_over_bigrams(spark):
    corpus_df = make_documents_df(spark, [(1, "good fine nice"), (2, "bad bad bad")])
    rules = QualityRules(
        fit_log_ratios(corpus_df, corpus_df.filter("doc_id = 1"), smoothing=1)
    )
    good_ratio, bad_ratio = (
        ratio
        for _, ratio in rows(
            evaluate_quality_rules(corpus_df, rules), "doc_id", "log_ratio"
        )
    )
    assert good_ratio == pytest.approx(
        (2 * math.log(3 / 2) + math.log(2 / 1.5)) / 3, abs=1e-3
    )
    assert bad_ratio == pytest.approx(
        (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3, abs=1e-3
    )


@pytest.mark.parametrize("junk_every", [5, 10**6])
def test_filter_drops_junk_and_keeps_all_clean_documents(spark, junk_every):
    corpus_df = make_documents_df(
        spark,
        [
            (n, generate_prose(n) if n % junk_every else generate_junk_text(n))
            for n in range(1, 900)
        ],
    )
    clean_df = corpus_df.filter(col("doc_id") % junk_every != 0)
    rules = QualityRules(fit_log_ratios(corpus_df, clean_df.filter("doc_id < 400")))
    assert rows(filter_by_quality_rules(corpus_df, rules)) == rows(clean_df)


def test_single_scan_fit_matches_two_scan_fit(odd_documents):
    is_trusted = col("doc_id") % 2 == 0
    two_scan_ratios = fit_log_ratios(odd_documents, odd_documents.filter(is_trusted))
    assert fit_log_ratios_within(odd_documents, is_trusted) == two_scan_ratios


def test_filter_keeps_heavily_duplicated_clean_text(spark):
    corpus_df = make_documents_df(
        spark, [(n, generate_prose(min(n, 600))) for n in range(900)]
    )
    rules = QualityRules(fit_log_ratios(corpus_df, corpus_df.filter("doc_id < 300")))
    assert filter_by_quality_rules(corpus_df, rules).count() == 900


def test_log_ratios_are_zero_without_trusted_documents(odd_documents, no_documents):
    assert set(fit_log_ratios(odd_documents, no_documents)) == {0}
    assert evaluate_quality_rules(
        no_documents, QualityRules(fit_log_ratios(no_documents, no_documents))
    ).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_verdicts_match_labels(spark, data_dir, scale):
    root = str(data_dir / scale)
    labelled_df = rule_verdicts(spark, root).join(
        read_table(spark, root, "labels"), "doc_id"
    )
    assert set(rows(labelled_df.filter("NOT base_failed"), "quality", "kept")) == {
        (0, False),
        (1, True),
    }
