"""Language-independent line features for the quality classifier."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm import ragged
from ledgerloom.llm.words import byte_classes, extended, ngram_hashes, split_words

_CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "pause",
    "stop",
    "mark",
    "symbol",
    "unprintable",
)
_LETTER, _CAPITAL, _DIGIT, _SPACE, _PAUSE, _STOP, _MARK, _SYMBOL, _UNPRINTABLE = range(
    len(_CHARACTER_CLASSES)
)

# Overrides for characters whose role in prose differs from their Unicode category.
_CLASS_OF_CHARACTER = (
    dict.fromkeys(",;:", _PAUSE)
    | dict.fromkeys(".?。", _STOP)
    | dict.fromkeys("#%&*/@\\_", _SYMBOL)
)
_CLASS_OF_CATEGORY = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "P": _MARK, "S": _SYMBOL}

FEATURES = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "starts_with_capital",
    "ends_with_stop",
    "log_words",
    "log_bytes_per_word",
    "stuttered_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
)


class LineFeatures(NamedTuple):
    """The trimmed, non-blank lines of a batch of texts, with one row of `FEATURES` per line."""

    per_text: np.ndarray
    numbers: np.ndarray
    content: pa.StringArray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    raw_lines = pc.split_pattern(texts, "\n")
    raw_line_counts = ragged.list_lengths(raw_lines)
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_non_blank)
    line_counts = ragged.row_sums(is_non_blank, raw_line_counts)
    utf8, sizes = ragged.from_binary_array(lines, np.uint8)
    features = np.column_stack(
        [
            *_character_features(utf8, sizes),
            *_word_repetition_features(lines, sizes, line_counts),
        ]
    )
    return LineFeatures(
        line_counts,
        ragged.positions_in_row(raw_line_counts)[is_non_blank],
        lines,
        features,
    )


def _character_features(utf8: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    classes = byte_classes(utf8, _classify_characters)
    offsets = ragged.offsets(sizes)
    bins = np.repeat(np.arange(len(sizes)) * len(_CHARACTER_CLASSES), sizes)
    bins += classes
    counts = np.bincount(bins, minlength=len(sizes) * len(_CHARACTER_CLASSES)).reshape(
        -1, len(_CHARACTER_CLASSES)
    )
    return [
        counts / sizes[:, None],
        classes[offsets[:-1]] == _CAPITAL,
        classes[offsets[1:] - 1] == _STOP,
    ]


def _word_repetition_features(
    lines: pa.Array, sizes: np.ndarray, line_counts: np.ndarray
) -> list[np.ndarray]:
    """Return each line's log word count, log bytes per word and three repetition ratios.

    The ratios are the fractions of words that repeat the previous word, occur earlier in the line,
    or end a trigram already seen in the text.
    """
    words = split_words(lines)
    hashes = words.hashes
    line_idx = ragged.row_indices(words.lengths)
    positions = ragged.positions_in_row(words.lengths)
    text_idx = ragged.row_indices(line_counts)[line_idx]
    trigram_ends = np.flatnonzero(positions >= 2)
    repeat_line_indices = (
        line_idx[(hashes == np.roll(hashes, 1)) & (positions > 0)],
        line_idx[_is_repeat(extended(line_idx, hashes))],
        line_idx[
            trigram_ends[
                _is_repeat(extended(text_idx, ngram_hashes(hashes, 3))[trigram_ends])
            ]
        ],
    )
    ratios = [
        np.bincount(indices, minlength=len(lines)) / words.lengths
        for indices in repeat_line_indices
    ]
    return [np.log(words.lengths), np.log((sizes + 1) / words.lengths), *ratios]


def _is_repeat(keys: np.ndarray) -> np.ndarray:
    """Flag keys that already occurred earlier in the array.

    Dictionary codes are assigned in order of first appearance, so a key is new exactly where
    the running maximum of the codes increases.
    """
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _classify_characters(characters: str) -> bytes:
    return bytes(map(_character_class, characters))


def _character_class(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    default_class = _CLASS_OF_CATEGORY.get(
        unicodedata.category(character)[0], _UNPRINTABLE
    )
    return _CLASS_OF_CHARACTER.get(character, default_class)
