"""Tests for stupid backoff scoring against a recursive reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.backoff import (
    BackoffSettings,
    count_ngrams,
    score_documents,
    score_leaving_one_out,
)
from ledgerloom.llm.definitions import load_sql_definition
from ledgerloom.llm.queries import backoff_scores
from ledgerloom.llm.words import sort_hashes_with_indices
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.storage import ScratchDir
from tests.comparing import assert_same_table, query_export, rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    split_words,
)


def compute_reference_scores(spark, documents, corpus, order: int, left_out: int):
    def ngrams(text, size):
        words = split_words(text, lower=True)
        return [
            tuple(words[max(end - size, 0) : end]) for end in range(1, len(words) + 1)
        ]

    counts = Counter(
        g
        for _, text in corpus
        for n in range(order + 1)
        for g in ngrams(text, n)
        if len(g) == n
    )

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()] - left_out, 1)
        count = counts[ngram] - left_out
        return (
            count / (counts[ngram[:-1]] - left_out)
            if count > 0
            else 0.4 * score(ngram[1:])
        )

    expected = []
    for doc_id, text in documents:
        log_scores = [math.log(score(ngram)) for ngram in ngrams(text, order)]
        expected.append(
            (
                doc_id,
                len(log_scores),
                math.fsum(log_scores),
                math.exp(-sum(log_scores) / len(log_scores)) if log_scores else None,
            )
        )
    return create_dataframe(
        spark,
        expected,
        "doc_id long, n_words long, log_score double, perplexity double",
    )


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_reference_across_shards_and_passes(
    spark, odd_documents, order
):
    settings = BackoffSettings(order, chunk_bytes=2000, ngrams_per_shard=9000, passes=2)
    expected_df = compute_reference_scores(
        spark, edge_case_rows(), edge_case_rows(), order, left_out=1
    )
    assert_same_table(score_leaving_one_out(odd_documents, settings), expected_df)


def test_scores_new_documents_with_counts_from_another_corpus(spark):
    corpus = [(n, generate_prose(n)) for n in range(50)]
    new_documents = [
        (1, generate_prose(1)),
        (2, generate_prose(99)),
        (3, "wholly unknown words"),
        (4, None),
    ]
    scores_df = score_documents(
        make_documents_df(spark, new_documents),
        count_ngrams(make_documents_df(spark, corpus)),
    )
    assert_same_table(
        scores_df, compute_reference_scores(spark, new_documents, corpus, 3, left_out=0)
    )
    known, similar, unknown, _ = (
        perplexity for _, perplexity in rows(scores_df, "doc_id", "perplexity")
    )
    assert known < similar < unknown


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, "nothing repeats here")]])
def test_scores_corpus_without_repeated_ngrams(spark, given):
    assert_same_table(
        score_leaving_one_out(make_documents_df(spark, given)),
        compute_reference_scores(spark, given, given, 3, 1),
    )


def test_count_and_join_reuse_one_ngram_shuffle(spark, monkeypatch):
    plans, original_freeze = [], ScratchDir.freeze

    def record_plan_and_freeze(scratch, df):
        df.collect()
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return original_freeze(scratch, df)

    monkeypatch.setattr(ScratchDir, "freeze", record_plan_and_freeze)
    score_leaving_one_out(
        make_documents_df(spark, [(n, generate_prose(n)) for n in range(5)])
    )
    assert "ReusedExchange" in plans[-1]
    assert plans[-1].count("MapInArrow") == 1


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("bits", [3, 20, 63])
def test_hash_sort_is_exact_even_when_only_low_bits_differ(size, bits):
    hashes = np.tile(np.random.default_rng(1).integers(-(2**bits), 2**bits, size), 2)
    sorted_hashes, indices = sort_hashes_with_indices(hashes)
    assert sorted_hashes.tolist() == hashes[indices].tolist() == sorted(hashes.tolist())
    assert sorted(indices.tolist()) == list(range(len(hashes)))


def test_sample_export_matches_sql_definition(spark, sample_export):
    assert_same_table(
        backoff_scores(spark, sample_export),
        query_export(sample_export, load_sql_definition("backoff_scores")),
    )
