"""Tests for bytecode decoding and similarity against pure-Python references. Handwritten bytecode is synthetic."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.bytecode import (
    parse_instructions,
    is_valid_bytecode,
    extract_pushed_addresses,
)
from ledgerloom.sketches import near_duplicates
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import query_export, rows
from tests.exports import contract, write_export


def decode(code: bytes) -> list[str]:
    instructions, offset = [], 0
    while offset < len(code):
        size = 1 + (code[offset] - 0x5F if 0x60 <= code[offset] <= 0x7F else 0)
        instructions.append(code[offset : offset + size].hex())
        offset += size
    return instructions


def brute_force_similar_pairs(export: str) -> dict[tuple[str, str], float]:
    shingles = {}
    for (text,) in rows(
        query_export(export, "SELECT DISTINCT trim(bytecode, ' ') FROM raw_contracts")
    ):
        if re.fullmatch("0x([0-9a-fA-F]{2}){8,}", text or ""):
            code, code_hash = (
                bytes.fromhex(text[2:]),
                hashlib.sha256(text.lower().encode()).hexdigest(),
            )
            shingles[code_hash] = {
                code[start : start + 8] for start in range(len(code) - 7)
            }
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def test_fully_decodes_bytecode_of_any_length(spark):
    rng = random.Random(1)
    codes = [rng.randbytes(size) for size in (*range(1, 70), 24_576, 200_000)]
    codes += [
        b"\x5b" * 100_000 + b"\x73" + b"\xaa" * 20,
        b"\x7f\x73" + b"\xbb" * 40,
        b"\x73" * 20,
    ]
    df = create_dataframe(
        spark, [(c, f"0x{c.hex().upper()}") for c in codes], "code binary, text string"
    )
    text = col("text")
    decoded_df = df.select(
        "code",
        is_valid_bytecode(text),
        parse_instructions(text),
        extract_pushed_addresses(text),
    )
    for code, is_valid, instructions, addresses in decoded_df.collect():
        assert is_valid
        assert instructions == decode(code)
        assert set(addresses) == {
            i[2:] for i in instructions if i.startswith("73") and len(i) == 42
        }


def test_near_duplicates_have_exact_similarity_and_high_recall(spark, any_export):
    expected = brute_force_similar_pairs(any_export)
    actual = rows(near_duplicates.bytecode_near_duplicates(spark, any_export))
    assert all(expected[a, b] == similarity for a, b, similarity in actual)
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("tile_codes", [4, 256])
def test_detects_large_cluster_near_similarity_threshold(
    spark, tmp_path, monkeypatch, tile_codes
):
    monkeypatch.setattr(near_duplicates, "_TILE_CODES", tile_codes)
    rng = random.Random(2)
    template = rng.randbytes(2000)
    codes = [template + rng.randbytes(rng.randint(200, 300)) for _ in range(60)]
    codes += [template[:1000] + rng.randbytes(1000), b"\0" * 8, b"\0" * 9, b"\0" * 7]
    export = write_export(
        tmp_path, raw_contracts=[contract(bytecode=f"0x{c.hex()}") for c in codes]
    )
    expected = brute_force_similar_pairs(export)
    actual = rows(near_duplicates.bytecode_near_duplicates(spark, export))
    assert all(expected[a, b] == similarity for a, b, similarity in actual)
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 500


def test_splitting_large_bucket_avoids_most_comparisons(spark):
    # Any two of these sketches match on about 75% of their bits, as they would for bytecodes with 50% similarity.
    word_exprs = (
        f"xxhash64(id, {n}, 1) & xxhash64(id, {n}, 2) & xxhash64(id, {n}, 3)"
        for n in range(4)
    )
    large_bucket_df = spark.range(20_000).selectExpr(
        "id", f"array({', '.join(word_exprs)}) AS sketch", "7L AS bucket"
    )
    bucket_sizes_df = (
        near_duplicates._split_large_buckets(large_bucket_df).groupBy("bucket").count()
    )
    assert bucket_sizes_df.selectExpr("sum(count * count)").first()[0] < 20_000**2 / 2
