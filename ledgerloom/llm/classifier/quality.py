"""Train the line classifier on labelled documents and score a corpus with it.

A document's quality is the mean probability that its lines are good, weighted by line length.
Scoring is a single pass with no shuffle, and the model has only a few dozen parameters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from ledgerloom.llm import ragged
from ledgerloom.llm.chunks import map_documents, text_slices, sanitized_text
from ledgerloom.llm.classifier.crf import ChainCrf
from ledgerloom.llm.classifier.line_features import FEATURES, extract_line_features

QUALITY_THRESHOLD = 0.3

# Feature extraction allocates several per-byte arrays; at this chunk size they fit in the CPU cache.
_CHUNK_BYTES = 256 << 10


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_passages: int = 8_000,
    lines_per_passage: int = 32,
) -> ChainCrf:
    """Fit the model on `labels` (`doc_id`, `quality` 0 or 1). Each line inherits its document's label.

    The training set is sampled by hash and capped at `max_passages` passages of up to `lines_per_passage`
    lines, from at most `max_passages` documents. Null labels and ids with conflicting labels are excluded.
    If there is no labelled text, the model gives every line a probability of 0.5.
    """
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("mean"))
        .filter("mean IN (0, 1)")
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_passages)
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )

    def split_into_passages(chunk: pa.RecordBatch) -> list:
        lines = extract_line_features(chunk["text"])
        text_idx = ragged.row_indices(lines.per_text)
        passage_idx = ragged.positions_in_row(lines.per_text) // lines_per_passage
        lengths = ragged.run_lengths(text_idx, passage_idx)
        starts = ragged.offsets(lengths)[:-1]
        doc_labels = chunk.select(["doc_id", "is_good"]).take(text_idx[starts])
        return [
            *doc_labels.columns,
            passage_idx[starts],
            ragged.to_binary_array(lines.features, lengths * len(FEATURES)),
        ]

    schema_ddl = "doc_id long, is_good boolean, part long, features binary"
    passages = map_documents(
        labelled_docs,
        split_into_passages,
        schema_ddl,
        (col("mean") == 1).alias("is_good"),
    )
    sorted_passages = passages.distinct().orderBy(
        xxhash64("part", "doc_id"), "features"
    )
    sample = sorted_passages.limit(max_passages).toArrow()
    if not len(sample):
        return ChainCrf.fit(
            np.zeros((0, len(FEATURES))), np.zeros(0, bool), np.zeros(0, int)
        )
    features, flat_lengths = ragged.from_binary_array(sample["features"], float)
    lengths = flat_lengths // len(FEATURES)
    is_good = np.repeat(sample["is_good"].to_numpy(), lengths)
    return ChainCrf.fit(
        features.reshape(-1, len(FEATURES)), is_good, _splice_passages(lengths)
    )


def quality_score(model: ChainCrf) -> Column:
    """Score the quality of the `text` column from 0 to 1. Null, empty or blank text scores 0."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in text_slices(texts, _CHUNK_BYTES):
                yield pa.array(_document_scores(texts[chunk_slice], model))

    return score(sanitized_text())


def drop_low_quality(
    documents: DataFrame, model: ChainCrf, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose `quality_score` is at least `threshold`, preserving all columns."""
    return documents.filter(quality_score(model) >= threshold)


def label_lines(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return one row per non-blank line: `doc_id`, 0-based `line_number`, trimmed `line` and `good_probability`."""

    def score_lines(chunk: pa.RecordBatch) -> list:
        lines = extract_line_features(chunk["text"])
        doc_ids = chunk["doc_id"].take(ragged.row_indices(lines.per_text))
        return [
            doc_ids,
            lines.numbers,
            lines.content,
            model.marginals(lines.features, lines.per_text),
        ]

    return map_documents(
        documents,
        score_lines,
        "doc_id long, line_number long, line string, good_probability double",
    )


def _document_scores(texts: pa.Array, model: ChainCrf) -> np.ndarray:
    lines = extract_line_features(texts)
    text_idx = ragged.row_indices(lines.per_text)
    line_lengths = pc.utf8_length(lines.content).to_numpy()
    weighted_sums = np.bincount(
        text_idx,
        line_lengths * model.marginals(lines.features, lines.per_text),
        len(texts),
    )
    return weighted_sums / np.maximum(
        np.bincount(text_idx, line_lengths, len(texts)), 1
    )


def _splice_passages(lengths: np.ndarray) -> np.ndarray:
    """Return the chain lengths after concatenating every third passage onto the previous one.

    Labels are constant within a passage. Without these splices the model would never see a label
    transition, and would classify a mixed-quality document as all good or all bad.
    """
    return np.add.reduceat(lengths, np.flatnonzero(np.arange(len(lengths)) % 3 != 2))
