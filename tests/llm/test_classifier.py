"""Tests for the conditional random field against brute force, and for the classifier on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from ledgerloom.llm.classifier.crf import ChainCrf, ChainBatch
from ledgerloom.llm.classifier.quality import (
    drop_low_quality,
    fit_quality_model,
    label_lines,
    quality_score,
)
from ledgerloom.llm.queries import quality_scores, read_table
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    generate_junk_text,
    edge_case_rows,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_junk_text(n) if n % 4 == 0 else generate_prose(n))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 != 0)) for n in range(240)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (-1, 1),
        (-2, 0),
        (-5, 1),
        (2**63 - 1, 1),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents_df(spark, texts + edge_case_rows()),
        create_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def brute_force_marginals(features, weights):
    current_weights, prev_weights, next_weights = weights[3:].reshape(3, -1)
    padded = np.vstack([features[:1], features, features[-1:]])
    emission_scores = (
        weights[2]
        + features @ current_weights
        + padded[:-2] @ prev_weights
        + padded[2:] @ next_weights
    )
    label_sequences = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = [
        sum(weights[1 - a] for a, b in pairwise(labels) if a == b)
        for labels in label_sequences
    ]
    potentials = np.exp(label_sequences @ emission_scores + transition_scores)
    return potentials @ label_sequences / potentials.sum()


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12, 2))
    weights = rng.normal(size=9)
    actual = ChainCrf(np.zeros(2), np.ones(2), weights).marginals(
        features, np.array([7, 0, 1, 4])
    )
    expected = [
        brute_force_marginals(chain, weights) for chain in np.split(features, [7, 8])
    ]
    assert actual == pytest.approx(np.concatenate(expected))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    batch = ChainBatch(rng.normal(size=(30, 2)), np.array([1, 9, 20]))
    is_good = rng.random(30) < 0.6
    weights = rng.normal(size=9)
    loss_deltas = [
        batch.loss(weights + h, is_good)[0] - batch.loss(weights - h, is_good)[0]
        for h in np.eye(9) * 1e-6
    ]
    assert batch.loss(weights, is_good)[1] == pytest.approx(
        np.array(loss_deltas) / 2e-6, abs=1e-5
    )


def test_drops_unseen_junk_and_keeps_prose_with_all_columns(spark, model):
    unseen_df = make_documents_df(
        spark,
        [
            (n, generate_junk_text(n) if n % 2 else generate_prose(n))
            for n in range(1000, 1060)
        ],
    )
    assert rows(drop_low_quality(unseen_df, model)) == rows(
        unseen_df.filter("doc_id % 2 = 0")
    )


def test_mixed_quality_document_is_scored_per_line(spark, model):
    clean_text = generate_prose(2000, 300)
    mixed_df = make_documents_df(
        spark, [(1, f"{clean_text}\n\n{generate_junk_text(2001, 100)}")]
    )
    lines = rows(
        label_lines(mixed_df, model), "line_number", "line", "good_probability"
    )
    assert [prob > 0.5 for _, _, prob in lines] == [
        number <= clean_text.count("\n") for number, _, _ in lines
    ]
    weighted_mean = sum(len(line) * prob for _, line, prob in lines) / sum(
        len(line) for _, line, _ in lines
    )
    assert mixed_df.select(quality_score(model)).first()[0] == pytest.approx(
        weighted_mean
    )


def test_scores_every_edge_case_row(odd_documents, model):
    scored_rows = rows(odd_documents.select("text", quality_score(model)))
    assert len(scored_rows) == len(edge_case_rows())
    assert all(
        0 <= score <= 1 if (text or "").strip() else score == 0
        for text, score in scored_rows
    )


def test_model_fit_without_labels_returns_neutral_score(spark, no_documents):
    untrained_model = fit_quality_model(
        no_documents, create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert drop_low_quality(no_documents, untrained_model).isEmpty()
    assert rows(
        make_documents_df(spark, [(1, generate_junk_text(1))]).select(
            quality_score(untrained_model)
        )
    ) == [(0.5,)]


def test_predicts_held_out_labels_without_leakage(spark, sample_export, tmp_path):
    scores_df = quality_scores(spark, sample_export)
    labels_df = read_table(spark, sample_export, "labels").join(scores_df, "doc_id")
    held_out = rows(labels_df.filter("held_out"), "quality", "predicted")
    assert (
        sum(label == predicted for label, predicted in held_out)
        >= 0.98 * len(held_out)
        > 0
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_export}/documents.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(quality_scores(spark, str(tmp_path))) == rows(scores_df)
