"""Document scoring with a stupid-backoff n-gram model trained on a whole corpus.

Based on Brants et al., "Large Language Models in Machine Translation" (2007), using relational operations:

1. Documents are exploded into n-grams, identified by 64-bit hashes, and partitioned into shards by hash.
2. Each shard's n-grams are aggregated into its partition of the count table.
3. The exploded n-grams are joined to that table, shard by shard.
4. The counts are joined back to their documents, backoff is applied per word, and log scores are summed.

A corpus has several n-grams per word, so one Spark row per n-gram would be many times larger than the
text. Instead, the n-grams of a chunk of documents are shuffled as one row of arrays per shard. They are
pre-aggregated within each chunk, which also prevents common words or phrases from becoming hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, monotonically_increasing_id, try_divide

from ledgerloom.llm import ragged
from ledgerloom.llm.chunks import map_documents
from ledgerloom.llm.frames import hash_bucket, num_partitions_for, eager_shuffle_cleanup
from ledgerloom.llm.words import (
    TokenizedTexts,
    extended,
    sort_hashes_with_indices,
    split_words,
)
from ledgerloom.operators.reshape import union_all
from ledgerloom.storage import ScratchDir, freeze

_CHUNK_SCHEMA = "doc_ids array<long>, lengths array<long>, words long, ids binary, vocabulary binary"


@dataclass(frozen=True)
class BackoffSettings:
    """The model's `order` and backoff `factor`, plus tuning parameters that do not affect scores.

    Shards and chunks are processed in `passes`, each of which frees its shuffle files before the next.
    """

    order: int = 3
    factor: float = 0.4
    chunk_bytes: int = 4 << 20
    ngrams_per_shard: int = 2_000_000
    passes: int = 4


@dataclass(frozen=True)
class NgramCounts:
    """A `table` of `shard`, `gram` and `count` for all n-grams up to the order, and the number of `words`."""

    table: DataFrame
    words: int
    shards: int
    settings: BackoffSettings


class _NgramValues(NamedTuple):
    """Values for the fixed-size n-grams ending at each word, and a mask of those within a single document."""

    values: np.ndarray
    is_whole: np.ndarray


def count_ngrams(
    corpus: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> NgramCounts:
    """Count all n-grams in the corpus. Text is split on ASCII whitespace, and A to Z are lowercased."""
    with ScratchDir(corpus.sparkSession) as scratch, eager_shuffle_cleanup(
        corpus.sparkSession
    ):
        chunks = _build_chunks(corpus, settings, scratch)
        total_words, num_shards = _count_words_and_shards(chunks, settings)
        count_tables = [
            freeze(
                _build_count_table(
                    _explode_ngrams(chunks, settings.order, num_shards, shard_range),
                    min_count=1,
                )
            )
            for shard_range in _shard_ranges(num_shards, settings.passes)
        ]
        return NgramCounts(union_all(count_tables), total_words, num_shards, settings)


def score_documents(documents: DataFrame, counts: NgramCounts) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_score` (natural log) and `perplexity` for each document.

    A word's score is the relative frequency of its longest known n-gram, times the backoff factor for
    each context word dropped. An out-of-vocabulary word backs off once more, to a count of 1. Contexts
    never cross document boundaries. A document with no words has a log score of 0 and null perplexity.
    """
    settings, lookup_results = counts.settings, []
    with ScratchDir(documents.sparkSession) as scratch, eager_shuffle_cleanup(
        documents.sparkSession
    ):
        chunks = _build_chunks(documents, settings, scratch)
        for shard_range in _shard_ranges(counts.shards, settings.passes):
            query_ngrams = _explode_ngrams(
                chunks, settings.order, counts.shards, shard_range
            ).drop("counts")
            count_table = counts.table.filter(
                col("shard").between(shard_range[0], shard_range[-1])
            )
            lookup_results.append(
                scratch.freeze(_with_counts(query_ngrams, count_table))
            )
        return _aggregate_document_scores(
            chunks, lookup_results, settings, counts.words, left_out=0
        )


def score_leaving_one_out(
    corpus: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> DataFrame:
    """Like `score_documents`, but score a corpus against its own model using leave-one-out counts.

    The model contains every n-gram in the corpus, so each count is decremented to exclude the occurrence
    being scored. The count table can therefore omit singletons, which are the vast majority of n-grams.
    The aggregation and the join reuse one shuffle, so the corpus is exploded and shuffled only once.
    """
    with ScratchDir(corpus.sparkSession) as scratch, eager_shuffle_cleanup(
        corpus.sparkSession
    ):
        chunks = _build_chunks(corpus, settings, scratch)
        lookup_results = []
        total_words, num_shards = _count_words_and_shards(chunks, settings)
        for shard_range in _shard_ranges(num_shards, settings.passes):
            ngrams = _explode_ngrams(chunks, settings.order, num_shards, shard_range)
            lookup_results.append(
                scratch.freeze(
                    _with_counts(ngrams, _build_count_table(ngrams, min_count=2))
                )
            )
        return _aggregate_document_scores(
            chunks, lookup_results, settings, total_words, left_out=1
        )


def _build_chunks(
    documents: DataFrame, settings: BackoffSettings, scratch: ScratchDir
) -> DataFrame:
    """Tokenize documents once and materialize them as one row per chunk, each with a unique id."""

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"])
        doc_columns = [
            ragged.to_list_array(values, [len(chunk)])
            for values in (chunk["doc_id"], words.lengths)
        ]
        # Store the ids as byte planes, since their high bytes are mostly zero and compress well.
        id_bytes = words.ids.view(np.uint8).reshape(-1, words.ids.itemsize).T.tobytes()
        return [
            *doc_columns,
            [len(words.ids)],
            [id_bytes],
            [words.vocabulary.tobytes()],
        ]

    chunks = map_documents(
        documents, tokenize_chunk, _CHUNK_SCHEMA, chunk_bytes=settings.chunk_bytes
    )
    return scratch.freeze(chunks.withColumn("chunk", monotonically_increasing_id()))


def _count_words_and_shards(
    chunks: DataFrame, settings: BackoffSettings
) -> tuple[int, int]:
    total_words = chunks.agg(F.sum("words")).first()[0] or 0
    return total_words, num_partitions_for(
        total_words * settings.order, settings.ngrams_per_shard
    )


def _build_count_table(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Aggregate exploded n-grams into `shard`, `gram` and total `count`, dropping those below `min_count`."""

    def aggregate_shard(key: tuple, shard_ngrams: pa.Table) -> pa.Table:
        grams, _ = ragged.from_binary_array(shard_ngrams["grams"], np.int64)
        counts, _ = ragged.from_binary_array(shard_ngrams["counts"], np.int32)
        grams, sort_idx = sort_hashes_with_indices(grams)
        lengths = ragged.run_lengths(grams)
        totals = ragged.row_sums(counts[sort_idx], lengths)
        is_frequent = totals >= min_count
        unique_grams = grams[ragged.offsets(lengths)[:-1][is_frequent]]
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(unique_grams)),
                "gram": unique_grams,
                "count": totals[is_frequent],
            }
        )

    return ngrams.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, gram long, count long"
    )


def _with_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Join exploded n-grams to a count table, shard by shard."""
    cogrouped = ngrams.groupBy("shard").cogroup(count_table.groupBy("shard"))
    return cogrouped.applyInArrow(
        _lookup_counts, "chunk long, shard long, counts binary"
    )


def _aggregate_document_scores(
    chunks: DataFrame,
    lookup_results: list[DataFrame],
    settings: BackoffSettings,
    total_words: int,
    left_out: int,
) -> DataFrame:
    """Cogroup the counts from all passes with their chunks and compute per-document scores."""

    def score_chunk(chunk: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        return _sum_per_document(chunk, chunk_counts, settings, total_words, left_out)

    score_dfs = []
    for bucket in range(len(lookup_results)):
        in_bucket = hash_bucket(len(lookup_results), "chunk") == bucket
        grouped_chunks, grouped_counts = (
            df.filter(in_bucket).groupBy("chunk")
            for df in (chunks, union_all(lookup_results))
        )
        score_dfs.append(
            freeze(
                grouped_chunks.cogroup(grouped_counts).applyInArrow(
                    score_chunk, "doc_id long, n_words long, log_score double"
                )
            )
        )
    return union_all(score_dfs).withColumn(
        "perplexity", exp(-try_divide("log_score", "n_words"))
    )


def _shard_ranges(num_shards: int, num_passes: int) -> list[range]:
    step = num_partitions_for(num_shards, num_passes)
    return [
        range(start, min(start + step, num_shards))
        for start in range(0, num_shards, step)
    ]


def _explode_ngrams(
    chunks: DataFrame, order: int, num_shards: int, shard_range: range
) -> DataFrame:
    """Return the sorted distinct `grams` and their `counts` for each `chunk` and each `shard` in the range."""
    lower_bounds = np.array(
        [_shard_lower_bound(shard, num_shards) for shard in shard_range]
    )
    max_hash = _shard_lower_bound(shard_range.stop, num_shards) - 1

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            unique_grams, counts = _count_ngrams_in_range(
                _decode_chunk_words(chunk), order, lower_bounds[0], max_hash
            )
            lengths = np.diff(
                np.searchsorted(unique_grams, lower_bounds), append=len(unique_grams)
            )
            shard_ids = shard_range.start + np.flatnonzero(lengths)
            lengths = lengths[lengths > 0]
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(chunk["chunk"][0], len(shard_ids)),
                    "shard": shard_ids,
                    "grams": ragged.to_binary_array(unique_grams, lengths),
                    "counts": ragged.to_binary_array(counts.astype(np.int32), lengths),
                }
            )

    return chunks.mapInArrow(
        explode_batches, "chunk long, shard long, grams binary, counts binary"
    )


def _count_ngrams_in_range(
    words: TokenizedTexts, order: int, min_hash: int, max_hash: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes in an inclusive range, and their counts."""

    def in_range(grams: np.ndarray) -> np.ndarray:
        return (grams >= min_hash) & (grams <= max_hash)

    # Count unigrams by id, so each is sorted once instead of once per occurrence.
    unigram_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    selected_ids = np.flatnonzero(in_range(words.vocabulary) & (unigram_counts > 0))
    higher_order = (
        grams.compress(in_range(grams) & is_whole)
        for grams, is_whole in _iter_higher_order_ngrams(words, order)
    )
    unique_grams, counts = np.unique(
        np.concatenate([words.vocabulary[selected_ids], *higher_order]),
        return_counts=True,
    )
    unigrams, sort_idx = sort_hashes_with_indices(words.vocabulary[selected_ids])
    np.add.at(
        counts,
        np.searchsorted(unique_grams, unigrams),
        unigram_counts[selected_ids[sort_idx]] - 1,
    )
    return unique_grams, counts


def _lookup_counts(query_ngrams: pa.Table, count_table: pa.Table) -> pa.Table:
    """Replace each n-gram with its count, or 0 if absent. Single precision is sufficient for log scores."""
    query_ngrams = query_ngrams.select(["chunk", "shard", "grams"])
    if not len(query_ngrams):
        return query_ngrams.rename_columns({"grams": "counts"})
    grams, lengths = ragged.from_binary_array(query_ngrams["grams"], np.int64)
    keys = count_table["gram"].to_numpy()
    sort_idx = np.argsort(keys, kind="stable")
    keys = keys[sort_idx]
    counts = count_table["count"].to_numpy()[sort_idx].astype(np.float32)
    key_idx = np.searchsorted(keys, grams)
    matched_counts = np.pad(counts, (0, 1))[key_idx] * (
        np.pad(keys, (0, 1))[key_idx] == grams
    )
    return query_ngrams.drop_columns("grams").append_column(
        "counts", ragged.to_binary_array(matched_counts, lengths)
    )


def _sum_per_document(
    chunk: pa.Table,
    chunk_counts: pa.Table,
    settings: BackoffSettings,
    total_words: int,
    left_out: int,
) -> pa.Table:
    words = _decode_chunk_words(chunk)
    log_scores = np.zeros(0)
    if len(chunk_counts):
        # Shards are hash ranges, so sorting by shard aligns the counts with the chunk's sorted distinct n-grams.
        ngram_counts, _ = ragged.from_binary_array(
            chunk_counts.sort_by("shard")["counts"], np.float32
        )
        unigram_counts, higher_order_counts = _counts_by_position(
            words, settings.order, ngram_counts.astype(float) - left_out
        )
        log_scores = _backoff_log_scores(
            unigram_counts,
            higher_order_counts,
            max(total_words - left_out, 1),
            settings.factor,
        )
    doc_scores = np.bincount(
        ragged.row_indices(words.lengths), log_scores, len(words.lengths)
    ).astype(float)
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_words": words.lengths,
            "log_score": doc_scores,
        }
    )


def _counts_by_position(
    words: TokenizedTexts, order: int, ngram_counts: np.ndarray
) -> tuple[np.ndarray, list[_NgramValues]]:
    """Map the counts of the sorted distinct n-grams to the unigram and higher-order n-grams ending at each word."""
    used_ids = np.flatnonzero(np.bincount(words.ids))
    higher_order = list(_iter_higher_order_ngrams(words, order))
    grams_by_order = [
        words.vocabulary[used_ids],
        *(grams[is_whole] for grams, is_whole in higher_order),
    ]
    grams, sort_idx = sort_hashes_with_indices(np.concatenate(grams_by_order))
    counts = np.empty(len(grams))
    counts[sort_idx] = np.repeat(ngram_counts, ragged.run_lengths(grams))
    unigram_counts, *higher_order_counts = ragged.split(
        counts, list(map(len, grams_by_order))
    )

    def scatter(values: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
        dense = np.zeros(length)
        dense[positions] = values
        return dense

    masks = (is_whole for _, is_whole in higher_order)
    aligned_counts = [
        _NgramValues(scatter(values, mask, len(mask)), mask)
        for values, mask in zip(higher_order_counts, masks, strict=True)
    ]
    return (
        scatter(unigram_counts, used_ids, len(words.vocabulary)).take(words.ids),
        aligned_counts,
    )


def _backoff_log_scores(
    unigram_counts: np.ndarray,
    higher_order_counts: list[_NgramValues],
    total_words: int,
    factor: float,
) -> np.ndarray:
    """Compute each word's log score from the counts of the n-grams of each order that end at it."""
    score = np.where(unigram_counts > 0, unigram_counts, factor) / total_words
    lower_order_counts = unigram_counts
    for counts, is_whole in higher_order_counts:
        np.multiply(score, factor, out=score, where=is_whole)
        score[1:] = np.where(
            counts[1:] > 0,
            counts[1:] / np.maximum(lower_order_counts[:-1], 1),
            score[1:],
        )
        lower_order_counts = counts
    return np.log(score, out=score)


def _decode_chunk_words(chunk: pa.RecordBatch | pa.Table) -> TokenizedTexts:
    *low_planes, high_plane = np.frombuffer(
        chunk["ids"][0].as_buffer(), np.uint8
    ).reshape(4, -1)
    ids = high_plane.astype(np.int32)
    for byte_plane in reversed(low_planes):
        ids <<= 8
        ids |= byte_plane
    vocabulary = np.frombuffer(chunk["vocabulary"][0].as_buffer(), np.int64)
    return TokenizedTexts(
        vocabulary, ids.astype(np.intp), chunk["lengths"][0].values.to_numpy()
    )


def _iter_higher_order_ngrams(
    words: TokenizedTexts, order: int
) -> Iterator[_NgramValues]:
    """For each n from 2 to `order`, yield the hashes of the n-grams ending at each word."""
    grams = word_hashes = words.vocabulary.take(words.ids).view(np.uint64)
    doc_starts = ragged.offsets(words.lengths)[:-1]
    is_whole = np.ones(len(word_hashes), bool)
    for offset in range(order - 1):
        grams = extended(np.roll(grams, 1), word_hashes)
        is_whole[doc_starts[words.lengths > offset] + offset] = False
        yield _NgramValues(grams.view(np.int64), is_whole.copy())


def _shard_lower_bound(shard: int, num_shards: int) -> int:
    """Return a shard's minimum hash. Shards are near-equal ranges of the signed 64-bit hash space."""
    return (-(-(shard << 32) // num_shards) - (1 << 31)) << 32
