"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import frames
from ledgerloom.llm.dedup.minhash import MinHash
from ledgerloom.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerloom.llm.definitions import load_sql_definition
from ledgerloom.llm.queries import near_duplicate_components
from ledgerloom.storage import ScratchDir
from tests.comparing import assert_same_table, query_export, rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_prose,
    split_words,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def brute_force_dedup(texts: list[str | None], shingle_size: int) -> list[tuple]:
    word_lists = [split_words(text, lower=True) for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in word_lists
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shift", "similarity"), [(900, 0), (300, 0.5), (100, 0.8)])
def test_corrected_jaccard_estimates_are_unbiased(bits, shift, similarity):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        numbered_words(start + s, start + s + 900)
        for start in range(0, 200_000, 2000)
        for s in (0, shift)
    ]
    signatures = minhash.signatures(
        minhash.minima(minhash.shingle_sets(pa.array(texts)))
    )
    assert len(signatures[0].as_py()) == minhash.hashes * bits // 8
    estimates = minhash.estimator(signatures)(
        np.arange(0, 200, 2), np.arange(1, 200, 2)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("words", [9, 900])
def test_pairs_at_threshold_pass_lsh_band_and_signature_filters(words):
    minhash = MinHash(shingle_words=1)
    left = np.arange(0, 1000, 2)
    texts = [
        numbered_words(n * 1000 + s, n * 1000 + s + words)
        for n in range(500)
        for s in (0, words // 9)
    ]
    minima = minhash.minima(minhash.shingle_sets(pa.array(texts)))
    band_keys = minhash.band_keys(minima)
    signature_batch = pa.record_batch({"signature": minhash.signatures(minima)})
    assert (band_keys[left] == band_keys[left + 1]).any(axis=1).all()
    assert minhash.may_be_alike(signature_batch, np.array([len(texts)]))(
        left, left + 1
    ).all()


def test_large_clusters_transitive_matches_and_near_misses_match_brute_force(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    texts = [generate_prose(1)] * 60 + [
        apply_random_edits(generate_prose(1), 2, seed) for seed in range(40)
    ]
    texts += [
        apply_random_edits(generate_prose(2), 5 + seed % 4, seed) for seed in range(60)
    ]
    texts += [numbered_words(start, start + 46) for start in range(0, 200, 5)]
    texts += [numbered_words(start, start + 45) for start in range(1000, 1050, 5)]
    texts += [
        None,
        "",
        "",
        " \n",
        "One",
        "one ",
        "ÉÉ",
        "éé",
        "a b",
        "A\tB",
        "a\u00a0b",
        generate_prose(3),
    ]
    actual_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        MinHash(shingle_words=2),
        block_size=12,
    )
    assert rows(actual_df) == brute_force_dedup(texts, 2)


def test_reports_each_edge_case_row_once(odd_documents, no_documents):
    actual = rows(find_near_duplicates(odd_documents), "doc_id", "component_id", "kept")
    assert actual == [
        (doc_id, doc_id, True) for (doc_id,) in rows(odd_documents, "doc_id")
    ]
    assert find_near_duplicates(no_documents).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_keeps_exactly_one_row_per_duplicate_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    expected_rows = [
        *set(edge_case_rows()),
        (-2, ""),
        (1, generate_prose(100)),
        (None, generate_prose(200)),
    ]
    duplicate_rows = [
        (2, apply_random_edits(generate_prose(100), 1, 1)),
        (None, generate_prose(100)),
        (1, generate_prose(100)),
        (None, generate_prose(200)),
    ]
    assert rows(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + expected_rows))
    ) == rows(make_documents_df(spark, expected_rows))


def test_deduplicates_in_one_scan_without_shuffle_when_ids_are_unique(spark, scratch):
    corpus_df = scratch.freeze(
        make_documents_df(spark, [(n, generate_prose(n % 5)) for n in range(200)])
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "sha2" not in plan and "Union" not in plan
    assert rows(deduplicated_df) == rows(corpus_df.filter("doc_id < 5"))


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_exploded_bands_are_not_auto_broadcast(spark, monkeypatch, operator):
    plans = []
    original_freeze = ScratchDir.freeze
    original_conf = spark.conf.getAll

    def record_plan_and_freeze(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_freeze(scratch, df)

    monkeypatch.setattr(ScratchDir, "freeze", record_plan_and_freeze)
    operator(make_documents_df(spark, [(n, generate_prose(n)) for n in range(5)]))
    (plan,) = (plan for plan in plans if "explode(bands" in plan)
    assert "Broadcast" not in plan
    assert spark.conf.getAll == original_conf


def test_sample_export_matches_sql_definition(spark, sample_export):
    expected = query_export(
        sample_export, load_sql_definition("near_duplicate_components")
    )
    assert_same_table(near_duplicate_components(spark, sample_export), expected)
