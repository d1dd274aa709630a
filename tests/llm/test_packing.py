"""Tests for sequence packing: the heuristic and its bounds against brute force, and lossless token round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.bpe.tokenizer import BpeTokenizer
from ledgerloom.llm.packing.bins import best_fit_decreasing, lower_bound
from ledgerloom.llm.packing.sequences import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from ledgerloom.llm.queries import packed_sequences, packing_plan, read_table
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows
from tests.llm.corpus import edge_case_rows

VOCABULARY_FILE = "byte_bpe_50k.json"


def brute_force_min_bins(lengths, capacity) -> int:
    def count_next_fit_bins(ordered_lengths):
        bins, remaining = 0, 0
        for length in ordered_lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def count_sequences(packed_df, capacity) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (
        zip(*pieces, strict=True) for pieces in sequences.values()
    ):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    return len(sequences)


def test_best_fit_selects_fullest_bin_that_fits():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 100), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(np.bincount(best_fit_decreasing(lengths, 100), lengths)) == sorted(
        loads
    )


def test_lower_bound_never_exceeds_optimum_and_is_often_tighter_than_naive_bound():
    rng, tighter_count = random.Random(1), 0
    for _ in range(300):
        capacity = rng.randrange(2, 40)
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        naive_bound = math.ceil(sum(lengths) / capacity)
        assert naive_bound <= bound <= brute_force_min_bins(lengths, capacity)
        tighter_count += bound > naive_bound
    assert tighter_count > 30
    assert lower_bound(np.bincount([34] * 10, minlength=101)) == 5


def test_exchanges_recover_most_efficiency_lost_to_partitioning(spark):
    lengths = np.random.default_rng(1).lognormal(5.5, 0.8, 6000).astype(int) % 1000 + 1
    pieces_df = create_dataframe(
        spark, enumerate(lengths.tolist()), "doc_id long, length long"
    )
    packing = pack_pieces(
        pieces_df.withColumns({"item": lit(1), "offset": lit("x")}),
        1000,
        pieces_per_partition=300,
    )
    partitioned_bins = sum(
        best_fit_decreasing(partition, 1000).max() + 1
        for partition in np.split(lengths, 20)
    )
    global_bins = best_fit_decreasing(lengths, 1000).max() + 1
    assert rows(packing.pieces, "doc_id", "length", "item") == [
        (*piece, 1) for piece in enumerate(lengths)
    ]
    assert (
        packing.lower_bound
        <= count_sequences(packing.pieces, 1000)
        == packing.sequences
    )
    assert packing.sequences < (partitioned_bins + global_bins) / 2


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_dataframe(spark, [(11,), (0,), (None,), (10,)], "length long"), 10
        )


def test_tokens_round_trip_for_edge_case_rows(odd_documents, published_tokenizer):
    packing = pack_pieces(
        split_into_pieces(
            odd_documents, BpeTokenizer.load(VOCABULARY_FILE), 64, end_id=7
        ),
        64,
    )
    actual = Counter()
    expected = Counter()
    reference_tokenizer = published_tokenizer(VOCABULARY_FILE)
    for _, token_ids, doc_ids, lengths in rows(assemble_sequences(packing.pieces)):
        pieces = np.split(np.frombuffer(token_ids, "<u4"), np.cumsum(lengths)[:-1])
        actual.update(zip(doc_ids, map(tuple, pieces), strict=True))
    for doc_id, text in edge_case_rows():
        token_ids = (
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        )
        expected.update(
            (doc_id, token_ids[max(end - 64, 0) : end])
            for end in range(len(token_ids), 0, -64)
        )
    assert actual == expected


def test_empty_input_returns_no_sequences(no_documents):
    assert packing_plan(no_documents).isEmpty()


def test_sample_is_split_correctly_and_packed_near_optimally(
    spark, data_dir, published_tokenizer
):
    root = str(data_dir / "sf0.001")
    reference_tokenizer = published_tokenizer(VOCABULARY_FILE)
    expected = []
    for doc_id, text in rows(read_table(spark, root, "documents"), "doc_id", "text"):
        token_ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_df = packed_sequences(spark, root)
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )
