"""Pre-tokenization: split UTF-8 text into the words within which BPE merges are applied.

Pretrained vocabularies define the split with one of two regular expressions. Both depend only on the
class of each character and of its neighbours, so splitting is vectorized over whole byte arrays.
"""

from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

from ledgerloom.llm import ragged
from ledgerloom.llm.words import byte_classes

# Pattern for vocabularies that drop whitespace and split numbers into single digits.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Suffixes that form a single word with a preceding apostrophe, in both patterns.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE = b"a0 "
_CLASS_PATTERNS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": " ", r"[^a0 ]": "."}


def _classify_characters(characters: str) -> bytes:
    """Classify with the `tokenizers` regex engine: the patterns target it, and its Unicode tables differ from Python's."""
    replacements = [
        normalizers.Replace(Regex(pattern), label)
        for pattern, label in _CLASS_PATTERNS.items()
    ]
    return normalizers.Sequence(replacements).normalize_str(characters).encode()


class PreTokenizer:
    """Splits concatenated text segments into words. Words never span segments, and atomic segments are not split."""

    def __init__(self, segments: Sequence[bytes], is_atomic: Sequence[bool]):
        segment_lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        self.utf8 = np.frombuffer(b"".join(segments), np.uint8)
        self.bounds = ragged.offsets(segment_lengths)
        self._classes = byte_classes(self.utf8, _classify_characters)
        for segment_idx in np.flatnonzero(is_atomic):
            self._classes[self.bounds[segment_idx] : self.bounds[segment_idx + 1]] = (
                _LETTER
            )
        self._is_bound = np.zeros(len(self.utf8) + 1, bool)
        self._is_bound[self.bounds] = True

    def bare_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the split offsets for `BARE_WORD_PATTERN`, and a mask of which resulting spans are words."""
        is_split = self._class_changes()
        is_split[:-1] |= (self._classes == _NUMBER) & ~_is_continuation_byte(self.utf8)
        self._cut_contractions(is_split)
        split_offsets = np.flatnonzero(is_split)
        return split_offsets, self._classes[split_offsets[:-1]] != _SPACE

    def spaced_words(self) -> np.ndarray:
        """Return the split offsets for byte-level vocabularies: runs of one class, each with its leading space."""
        is_split = self._class_changes()
        after_space = (
            np.flatnonzero(
                (self._classes == _SPACE) & is_split[1:] & ~self._is_bound[1:]
            )
            + 1
        )
        last_space = after_space - 1
        while (is_continuation := _is_continuation_byte(self.utf8[last_space])).any():
            last_space -= is_continuation
        is_split[last_space] = True
        is_split[after_space[self.utf8[last_space] == ord(" ")]] = False
        self._cut_contractions(is_split)
        return np.flatnonzero(is_split)

    def _class_changes(self) -> np.ndarray:
        is_split = self._is_bound.copy()
        is_split[1:-1] |= self._classes[1:] != self._classes[:-1]
        return is_split

    def _cut_contractions(self, is_split: np.ndarray) -> None:
        apostrophes = np.flatnonzero((self.utf8 == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~self._is_bound[matches + offset]]
                matches = matches[self.utf8[matches + offset] == letter]
            is_split[matches + 1] = False
            is_split[matches + 1 + len(suffix)] = True


def _is_continuation_byte(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 == 0x80
