"""Tests for byte-pair encoding against the reference `tokenizers` library."""

import json
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgerloom.llm.bpe.coding import decode, encode, round_trip
from ledgerloom.llm.bpe.merges import MergeTable
from ledgerloom.llm.bpe.tokenizer import BpeTokenizer
from ledgerloom.llm.queries import read_table, token_digests
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows
from tests.llm.corpus import edge_case_rows

BYTE_LEVEL = "byte_bpe_50k.json"
BARE_WORDS = "word_bpe_49k.json"
EDGE_CASE_TOKENS = "a s t ' 's 're 'll 'S 1 ² ! é e\u0301 Σ İ 😀 中 <|endoftext|> <|EndOfText|> <|startoftext|>".split()
EDGE_CASE_TOKENS += [" ", "  ", "\n", "\u00a0", "\u2003", "\x1c", "\x85", "\x00"]


@pytest.fixture(scope="module", params=[BYTE_LEVEL, BARE_WORDS])
def pair(request, published_tokenizer):
    return BpeTokenizer.load(request.param), published_tokenizer(request.param)


def assert_tokenizers_match(pair, texts):
    tokenizer, reference = pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TOKENS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_character_classes_match_reference_in_first_two_unicode_planes(pair):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    assert_tokenizers_match(
        pair,
        [
            "a".join(map(chr, code_points[i : i + 500]))
            for i in range(0, len(code_points), 500)
        ],
    )


def test_long_words_and_repeated_characters_merge_left_to_right(pair):
    long_word = "".join(random.Random(1).choices("abe", k=20_000))
    assert_tokenizers_match(
        pair, [long_word, *(char * length for char in "a= " for length in range(1, 70))]
    )


def test_edge_case_rows_round_trip_with_byte_level_vocabulary(odd_documents):
    tokenizer = BpeTokenizer.load(BYTE_LEVEL)
    decoded_df = decode(encode(odd_documents, tokenizer), tokenizer)
    assert Counter(rows(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_decode_handles_null_ids_unknown_ids_and_truncated_characters(spark):
    tokenizer = BpeTokenizer.load(BYTE_LEVEL)
    truncated_ids = tokenizer.encode(pa.array(["😀"]))[0].as_py()[:1]
    input_rows = [(1, None), (2, [0, None, -1, 10**6, 0]), (3, truncated_ids)]
    decoded_df = decode(
        create_dataframe(spark, input_rows, "doc_id long, ids array<int>"), tokenizer
    )
    assert rows(decoded_df) == [(1, ""), (2, "!!"), (3, "\ufffd")]


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert rows(round_trip(invalid_df, BpeTokenizer.load(BYTE_LEVEL)), "decoded") == [
        ("a\ufffdb",)
    ]


def test_empty_input_returns_empty_result(no_documents):
    assert round_trip(no_documents, BpeTokenizer.load(BARE_WORDS)).isEmpty()


def test_rejects_unsupported_vocabularies(published_tokenizer):
    definition = json.loads(published_tokenizer(BYTE_LEVEL).to_str())
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(definition | {"normalizer": {"type": "NFKC"}})
    with pytest.raises(ValueError, match="ranks before"):
        MergeTable(
            left=np.array([2, 0]), right=np.array([0, 1]), merged=np.array([3, 2])
        )


def test_sample_token_digests_match_reference_tokenizer(
    spark, data_dir, published_tokenizer
):
    root = str(data_dir / "sf0.001")
    reference = published_tokenizer(BARE_WORDS)
    expected = []
    for doc_id, text in rows(read_table(spark, root, "documents"), "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert rows(token_digests(spark, root)) == expected
