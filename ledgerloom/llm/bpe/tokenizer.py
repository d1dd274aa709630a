"""A byte-pair encoding (BPE) tokenizer that operates on Arrow string arrays."""

import json
import os
import re
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from ledgerloom.llm import ragged
from ledgerloom.llm.bpe.merges import MergeTable
from ledgerloom.llm.bpe.pretokens import BARE_WORD_PATTERN, PreTokenizer

_WORD_CACHE_SIZE = 100_000

# The normalizer config that bare-word vocabularies declare.
_CASE_FOLDING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin letters and common punctuation are already in NFC and lowercase identically in every Unicode version.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")


class BpeTokenizer:
    """BPE tokenizer for the two common vocabulary types in the `tokenizer.json` format.

    Byte-level vocabularies preserve case and whitespace. Bare-word vocabularies lowercase the text, drop
    whitespace and use an end-of-word suffix. Special tokens are recognised in the input but never added.
    """

    def __init__(self, config: dict):
        model = config["model"]
        self._bare_words = _is_bare_word_vocabulary(config)
        self._decodes_bytes = config["decoder"] is not None
        vocab = model["vocab"]
        merge_rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_rules
        ]
        self._merges = MergeTable(*np.array(merge_ids, np.int32).reshape(-1, 3).T)

        alphabet = _byte_alphabet()
        self._inner_byte = np.array([vocab[c] for c in alphabet], np.int32)
        word_suffix = model["end_of_word_suffix"] or ""
        self._last_byte = np.array([vocab[c + word_suffix] for c in alphabet], np.int32)

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known_words = pa.array(
            [token.encode() for token in special_tokens], pa.binary()
        )
        self._known_tokens = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )

        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | special_tokens).items()
        }
        if self._decodes_bytes:
            char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
            id_to_bytes |= {
                i: token.translate(char_to_byte).encode("latin-1")
                for token, i in vocab.items()
            }
        self._spellings = pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))], pa.binary()
        )

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Self:
        """Load a tokenizer file from a local directory, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = []
        is_special = []
        segments_per_text = []
        for text in texts.to_pylist():
            parts = self._special.split(text)
            parts[::2] = map(self._normalise, parts[::2])
            segments += map(str.encode, parts)
            is_special += (i % 2 == 1 for i in range(len(parts)))
            segments_per_text.append(len(parts))
        pretokenizer = PreTokenizer(segments, is_special)
        if self._bare_words:
            offsets, is_word = pretokenizer.bare_words()
            words = ragged.to_binary_array(pretokenizer.utf8, np.diff(offsets)).filter(
                is_word
            )
            starts = offsets[:-1][is_word]
        else:
            offsets = pretokenizer.spaced_words()
            words = ragged.to_binary_array(pretokenizer.utf8, np.diff(offsets))
            starts = offsets[:-1]
        tokens = self._tokens_of(words)
        first_word_indices = np.searchsorted(
            starts, pretokenizer.bounds[ragged.offsets(segments_per_text)]
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(first_word_indices), tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping null and unknown ids.

        If the vocabulary has no decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        lengths = ragged.list_lengths(ids)
        if not in_vocab.all():
            flat_ids = flat_ids[in_vocab]
            lengths = ragged.row_sums(in_vocab, lengths)
        token_bytes = ragged.to_list_array(self._spellings.take(flat_ids), lengths)
        if not self._decodes_bytes:
            return pc.binary_join(token_bytes, b" ").view(pa.string())
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _normalise(self, text: str) -> str:
        if not self._bare_words:
            return text
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return text.lower()
        return normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str(text)

    def _tokens_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word, applying BPE merges once per distinct word.

        The cache keeps the first words seen, which tend to include the most frequent ones.
        """
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        utf8, lengths = ragged.from_binary_array(
            dict_encoded.dictionary[num_cached:], np.uint8
        )
        symbols = self._inner_byte[utf8]
        word_ends = ragged.offsets(lengths)[1:] - 1
        symbols[word_ends] = self._last_byte[utf8[word_ends]]
        merged = ragged.to_list_array(*self._merges.merge(symbols, lengths))
        tokens = pa.concat_arrays([self._known_tokens, merged])
        self._known_words = dict_encoded.dictionary[:_WORD_CACHE_SIZE]
        self._known_tokens = tokens[:_WORD_CACHE_SIZE]
        return tokens.take(dict_encoded.indices[num_cached:])


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    spare_code_points = iter(range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else chr(next(spare_code_points))
        for c in map(chr, range(256))
    ]


def _is_bare_word_vocabulary(config: dict) -> bool:
    """Return True for a bare-word vocabulary and False for a byte-level one.

    Any other type raises `ValueError`, since it would be encoded incorrectly.
    """
    model = config["model"]
    pretokenizer = config["pre_tokenizer"]
    normalizer = config["normalizer"]
    first, *rest = (pretokenizer or {}).get("pretokenizers", [pretokenizer or {}])
    last = rest[-1] if rest else first
    is_standard_bpe = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            t[flag]
            for t in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and (config["decoder"] or last).get("type") == last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
    )
    if is_standard_bpe and not rest and last["use_regex"] and normalizer is None:
        return False
    splits_bare_words = len(rest) == 1 and first.get("pattern") == {
        "Regex": BARE_WORD_PATTERN
    }
    if is_standard_bpe and splits_bare_words and not last["use_regex"]:
        if (normalizer or {}).get("normalizers") == _CASE_FOLDING_NORMALIZERS:
            return True
    raise ValueError(
        "only byte-level and bare-word byte-pair vocabularies are supported"
    )
