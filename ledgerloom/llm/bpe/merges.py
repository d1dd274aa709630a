"""Vectorized byte-pair merges over a batch of words.

The symbols of all words are stored in one flat array. Each iteration merges every occurrence of each
word's lowest-ranked pair and removes words with no mergeable pairs. Ranks are looked up by binary search
over the sorted pair keys, and are recomputed only for the pairs that an iteration changed.
"""

import numpy as np

from ledgerloom.llm import ragged

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Merge rules in rank order, each mapping the token pair (`left`, `right`) to `merged`."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        _validate_merge_order(left, right, merged)
        keys = _pair_keys(left, right)
        ranks = np.argsort(keys)
        self._keys = np.append(keys[ranks], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = merged

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols into tokens. Input and output are a flat array plus per-word lengths."""
        symbols = symbols.astype(np.int32)
        word_ids = ragged.row_indices(lengths).astype(np.int32)
        ranks = self._rank_pairs(symbols, word_ids, np.arange(len(symbols)))
        tokens = [symbols[:0]]
        token_word_ids = [word_ids[:0]]
        while len(symbols):
            word_lengths = ragged.run_lengths(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, ragged.offsets(word_lengths)[:-1]),
                word_lengths,
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            tokens.append(symbols[finished_idx])
            token_word_ids.append(word_ids[finished_idx])

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            is_changed = np.zeros(len(symbols), bool)
            is_changed[merge_idx] = is_changed[merge_idx - 1] = True

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(is_changed[active_idx])
            ranks[stale_idx] = self._rank_pairs(symbols, word_ids, stale_idx)
        word_ids = np.concatenate(token_word_ids)
        sort_idx = np.argsort(word_ids, kind="stable")
        return np.concatenate(tokens)[sort_idx], np.bincount(
            word_ids, minlength=len(lengths)
        )

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[positions], symbols[next_positions])
        key_idx = np.searchsorted(self._keys, keys)
        is_mergeable = (
            (self._keys[key_idx] == keys)
            & (next_positions != positions)
            & (word_ids[next_positions] == word_ids[positions])
        )
        return np.where(is_mergeable, self._ranks[key_idx], _NO_MERGE)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, such as in "aaaaa", starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray
) -> None:
    """Check that no merge creates a higher-priority pair, which would make merging all occurrences at once incorrect."""
    ranks = np.arange(len(merged))
    creation_rank = np.full(np.max([left, right, merged], initial=0) + 1, -1)
    creation_rank[merged] = ranks
    if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
        raise ValueError("a merge rule ranks before a rule that makes one of its parts")
