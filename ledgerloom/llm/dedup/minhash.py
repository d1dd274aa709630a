"""Shingle sets, b-bit MinHash signatures and pairwise similarity predicates.

Based on Li and König, "b-Bit Minwise Hashing" (2010). Only the lowest b bits of each minhash are kept.
Different minhashes still collide in those bits with probability C = 2**-b, so a match rate of P
gives an estimated Jaccard similarity of (P - C) / (1 - C).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from ledgerloom.llm import ragged
from ledgerloom.llm.chunks import chunk_slices
from ledgerloom.llm.words import extended, ngram_hashes, split_words

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Sized so that a batch stays in the CPU cache while every hash function is applied to it.
_SHINGLES_PER_BATCH = 1 << 16
# Prefilter margin: a pair at the threshold is underestimated by this much about once in a million.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration and operations.

    Documents are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `threshold`. The band size is the largest for which a pair exactly at the threshold shares
    no band with probability at most `miss_rate`. `hashes` must be a multiple of 64.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    @property
    def band_size(self) -> int:
        sizes = range(1, self.hashes + 1)
        valid_sizes = (
            size
            for size in sizes
            if (1 - self.threshold**size) ** (self.hashes // size) <= self.miss_rate
        )
        return max(valid_sizes, default=1)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `shingle_words` words yields a single shingle, or none if it has no words.
        """
        words = split_words(texts)
        hashes = words.hashes
        shingles = ragged.split(ngram_hashes(hashes, self.shingle_words), words.lengths)
        sets = []
        for doc_words, doc_shingles in zip(
            ragged.split(hashes, words.lengths), shingles, strict=True
        ):
            if len(doc_words) < self.shingle_words:
                sets.append(ngram_hashes(doc_words, len(doc_words))[-1:])
            else:
                ordered = np.sort(doc_shingles[self.shingle_words - 1 :])
                sets.append(
                    np.concatenate(
                        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
                    )
                )
        return sets

    def minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minhashes: its minimum under each 24-bit multiply-shift hash function."""
        multipliers = np.array(
            [xxh32_intdigest(b"", seed) | 1 for seed in range(self.hashes)], np.uint32
        )
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        minhashes = np.zeros((len(sets), self.hashes), np.uint32)
        for chunk_slice in chunk_slices(sizes[non_empty], _SHINGLES_PER_BATCH):
            rows = non_empty[chunk_slice]
            shingles = np.concatenate([sets[row] for row in rows]).astype(np.uint32)
            starts = ragged.offsets(sizes[rows])[:-1]
            minhashes[rows] = np.transpose(
                [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
            )
        return minhashes >> 8

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Hash each band of untruncated minhashes to an LSH bucket key. Sets sharing a key are candidates."""
        size = self.band_size
        num_bands = self.hashes // size
        columns = (
            minhashes[:, offset : num_bands * size : size] for offset in range(size)
        )
        return reduce(
            extended, columns, np.tile(np.arange(num_bands), (len(minhashes), 1))
        ).view(np.int64)

    def signatures(self, minhashes: np.ndarray) -> pa.BinaryArray:
        """Pack the low bits of the minhashes into bit planes, least significant plane first."""
        planes = [np.packbits(minhashes >> bit & 1, axis=1) for bit in range(self.bits)]
        packed = np.hstack(planes)
        return ragged.to_binary_array(packed, np.full(len(packed), packed.shape[1]))

    def estimator(self, signatures: pa.Array) -> PairPredicate:
        """Return a function that estimates the Jaccard similarity of row pairs, corrected for b-bit collisions."""
        planes = ragged.from_binary_array(signatures, np.uint64)[0].reshape(
            len(signatures), self.bits, -1
        )
        planes, collision_prob = (
            np.ascontiguousarray(planes.swapaxes(0, 1)),
            0.5**self.bits,
        )

        def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatches = reduce(
                np.bitwise_or, (p.take(left, 0) ^ p.take(right, 0) for p in planes)
            )
            match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / self.hashes
            return (match_rate - collision_prob) / (1 - collision_prob)

        return estimate

    def may_be_alike(
        self, batch: pa.RecordBatch, _tile_lengths: np.ndarray
    ) -> PairPredicate:
        """Return a prefilter that accepts pairs whose `signature`s do not rule out meeting the threshold."""
        estimate = self.estimator(batch["signature"])
        collision_prob = 0.5**self.bits
        match_rate = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.hashes) / (
            1 - collision_prob
        )
        return (
            lambda left, right: estimate(left, right)
            >= self.threshold - _STANDARD_ERRORS * std_error
        )

    def are_alike(
        self, batch: pa.RecordBatch, tile_lengths: np.ndarray
    ) -> PairPredicate:
        """Return a predicate that accepts pairs whose exact Jaccard similarity on `text` meets the threshold.

        Both rows of a pair must be in the same tile.
        """
        prefilter = self.may_be_alike(batch, tile_lengths)
        threshold = Fraction(str(self.threshold))
        sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        tiles = ragged.split(np.arange(len(sets)), tile_lengths)
        masks = [
            mask
            for tile in tiles
            for mask in _shared_shingle_masks([sets[row] for row in tile])
        ]

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = prefilter(left, right)
            left, right = left[is_match], right[is_match]
            pairs = zip(left.tolist(), right.tolist(), strict=True)
            intersection = np.fromiter(
                ((masks[a] & masks[b]).bit_count() for a, b in pairs), object, len(left)
            )
            union = sizes[left] + sizes[right] - intersection
            is_match[is_match] = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return is_match

        return meets_threshold


def _shared_shingle_masks(sets: Sequence[np.ndarray]) -> Iterator[int]:
    """Yield each set as a bitmask over the shingles that occur in at least two of the sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_positions = np.cumsum(is_shared)
    for ids in ragged.split(shingle_ids, [len(shingles) for shingles in sets]):
        mask = np.zeros(bit_positions[-1] + 1, bool)
        mask[bit_positions[ids[is_shared[ids]]]] = True
        yield int.from_bytes(np.packbits(mask))
