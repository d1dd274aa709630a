"""Vectorised tokenisation, n-gram hashing and character classification of text batches, as flat arrays."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerloom.llm import ragged

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, encoded as `ids` into a `vocabulary` of 64-bit hashes."""

    vocabulary: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case ASCII letters and split on ASCII whitespace. Each distinct word is hashed once."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxh3_64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
    )
    ids = encoded.indices.to_numpy()
    is_word = ids != encoded.dictionary.index(b"").as_py()
    return TokenizedTexts(
        vocabulary, ids[is_word], ragged.row_sums(is_word, ragged.list_lengths(tokens))
    )


def extended(prefix_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next item in its sequence."""
    mixed = (
        prefix_hashes.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    ) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed += hashes
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each word together with the `ngram_size - 1` words before it.

    N-grams near the start of a text cross into another text; callers must exclude those positions.
    """
    ngrams = hashes
    for _ in range(ngram_size - 1):
        ngrams = extended(np.roll(ngrams, 1), hashes)
    return ngrams


def sort_hashes_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return signed 64-bit hashes in ascending order, along with their original indices.

    A sort is several times faster than an argsort, so each hash's low bits are replaced with its index. The
    few hashes that collide on the remaining high bits are re-sorted afterwards.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    colliding_prefixes = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    )
    starts = np.searchsorted(sorted_hashes, colliding_prefixes)
    lengths = (
        np.searchsorted(sorted_hashes, colliding_prefixes | index_mask, "right")
        - starts
    )
    positions = np.repeat(starts, lengths) + ragged.positions_in_row(lengths)
    source_positions = positions[np.argsort(sorted_hashes[positions])]
    sorted_hashes[positions], order[positions] = (
        sorted_hashes[source_positions],
        order[source_positions],
    )
    return sorted_hashes, order


def byte_classes(utf8: np.ndarray, classify: Callable[[str], bytes]) -> np.ndarray:
    """Map every UTF-8 byte to the class of its character. Each distinct character is classified once."""
    ascii_table = classify("".join(map(chr, range(128)))).ljust(256)
    classes = np.frombuffer(bytearray(utf8).translate(ascii_table), np.uint8)
    non_ascii_indices = np.flatnonzero(utf8 >= 0x80)
    code_points = np.frombuffer(
        utf8[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_point_table = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(code_point_table)
    code_point_table[distinct_code_points] = np.frombuffer(
        classify("".join(map(chr, distinct_code_points))), np.uint8
    )
    classes[non_ascii_indices] = np.repeat(
        code_point_table[code_points],
        2 + (code_points > 0x7FF).astype(int) + (code_points > 0xFFFF),
    )
    return classes
