"""Near-duplicate contract detection using MinHash LSH, verified with exact Jaccard similarity.

Banding follows Broder, "On the resemblance and containment of documents" (1997), and the sketches
follow Li and König, "b-Bit Minwise Hashing" (2010).
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    pandas_udf,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.functions.bytecode import bytecode_to_binary
from ledgerloom.operators.joins import lookup
from ledgerloom.sketches.shingles import SHINGLE_BYTES, signatures, similarities
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir, freeze

MIN_SIMILARITY = 0.8

# A pair collides in some band with probability 99.7% at similarity 0.8, 0.2% at 0.3 and 3e-7 at 0.1.
_BANDS, _HASHES_PER_BAND = 32, 8
_SKETCH_WORDS = _BANDS * _HASHES_PER_BAND // 64
# Sketches are within this Hamming distance for 99.9% of pairs at similarity 0.8, 9% at 0.6 and 0.1% at 0.5.
_MAX_DIFFERING_BITS = 42
# To limit skew, large buckets are split into tiles of about this many bytecodes, joined in separate tasks.
_TILE_CODES = 256
# Probability that a sketch bit matches for a pair at the threshold, and for a pair at similarity 0.5.
_BIT_AGREES = (1 + MIN_SIMILARITY) / 2
_BIT_AGREES_IN_CROWD = 0.75
# Expected number of collisions in a split bucket for a pair at the threshold, giving a 2% miss rate.
_SPLIT_ROUNDS = 4


def bytecode_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Find pairs of distinct bytecodes whose 8-byte shingles have a Jaccard similarity of at least 0.8.

    Bytecodes are identified by SHA-256 and deduplicated first. A pair is compared only if its
    signatures match on a whole band and are similar overall. The comparison uses the full bytecode, so
    every similarity is exact. About 4 in 1,000 pairs right at the threshold are missed (2% among
    thousands of similar bytecodes), and far fewer above it.
    """

    @pandas_udf("buckets array<bigint>, sketch array<bigint>")
    def compute_signatures(codes: pd.Series) -> pd.DataFrame:
        return signatures(codes, _BANDS, _HASHES_PER_BAND)

    with ScratchDir(spark) as scratch:
        codes_df = scratch.freeze(
            Ledger(spark, root)
            .distinct_codes(min_bytes=SHINGLE_BYTES)
            .select(
                col("code_sha256").alias("id"),
                bytecode_to_binary(col("bytecode")).alias("code"),
            )
            .withColumn("signature", compute_signatures("code"))
        )
        scored_df = _score_pairs(
            _find_candidate_pairs(codes_df.select("id", "signature.*"), scratch),
            codes_df.select("id", "code"),
        )
        return freeze(scored_df.where(col("similarity") >= MIN_SIMILARITY))


def _find_candidate_pairs(signatures_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return candidate pairs, each with the `cell` (pair of tiles) in which it was found.

    Joining on the bucket alone would pair all bytecodes built on the same library. The join therefore
    also limits the Hamming distance between sketches, and emits a pair only for its first shared bucket.
    """
    entries_df = signatures_df.selectExpr(
        "*", "posexplode(buckets) AS (band, bucket)"
    ).selectExpr("id", "sketch", "bucket", "slice(buckets, 1, band) AS earlier_buckets")
    entries_df = scratch.freeze(_split_large_buckets(entries_df))
    shared_buckets_df = entries_df.groupBy("bucket").count().where("count > 1")
    num_tiles = ceil(col("count") / _TILE_CODES).cast("int")
    members_df = lookup(entries_df, shared_buckets_df, "bucket").withColumn(
        "own_tile", pmod(F.hash("id"), num_tiles)
    )
    left_df = members_df.withColumn("tile", col("own_tile")).alias("a")
    right_df = members_df.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    ).alias("b")
    hamming_distance_sql = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
    )
    return (
        left_df.join(right_df, ["bucket", "tile"])
        .where(f"a.id < b.id AND {hamming_distance_sql} <= {_MAX_DIFFERING_BITS}")
        .where("NOT arrays_overlap(a.earlier_buckets, b.earlier_buckets)")
        .selectExpr(
            "a.id AS code_a",
            "b.id AS code_b",
            "xxhash64(bucket, tile, b.own_tile) AS cell",
        )
        .groupBy("code_a", "code_b")
        .agg(F.min("cell").alias("cell"))
    )


def _split_large_buckets(entries_df: DataFrame) -> DataFrame:
    """Split each large bucket by sampled sketch bits, over several rounds that sample different bits.

    Larger buckets use more bits. Bytecodes that only share a library then cost about n ** 1.4
    comparisons instead of n ** 2. A bucket is not split if that would save no comparisons.
    """
    num_bits = ceil(log(1 / _BIT_AGREES_IN_CROWD, col("count") / _TILE_CODES))
    num_rounds = ceil(_SPLIT_ROUNDS / F.pow(_BIT_AGREES, num_bits))
    should_split = num_rounds * F.pow(_BIT_AGREES_IN_CROWD, num_bits) < 1
    split_plans_df = (
        entries_df.groupBy("bucket")
        .count()
        .where("count > 1")
        .select(
            "bucket",
            when(should_split, num_bits).alias("bits"),
            when(should_split, num_rounds).otherwise(1).alias("divisions"),
        )
    )
    # An odd stride ensures that no bit is sampled twice in a round.
    bit_index_sql = (
        f"pmod(hash(division) + n * (hash(-division) | 1), {64 * _SKETCH_WORDS})"
    )
    bit_indices_sql = f"transform(sequence(1, bits), n -> {bit_index_sql})"
    sampled_bits = expr(
        f"transform({bit_indices_sql}, place -> getbit(sketch[place div 64], place % 64))"
    )
    exploded_df = lookup(entries_df, split_plans_df, "bucket").withColumn(
        "division", explode(sequence(lit(1), "divisions"))
    )
    return exploded_df.withColumn(
        "bucket", xxhash64("bucket", "division", sampled_bits)
    ).select(*entries_df.columns)


def _score_pairs(pairs_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Compute each pair's `similarity`, shuffling a bytecode once per cell rather than once per pair.

    A cell contains at most two tiles of bytecodes, which bounds the size of the lists and groups.
    """
    partners_df = (
        pairs_df.selectExpr(
            "cell", "stack(2, code_a, code_b, code_b, NULL) AS (id, partner)"
        )
        .groupBy("cell", "id")
        .agg(collect_list("partner").alias("partners"))
    )
    grouped_by_cell = lookup(partners_df, codes_df, "id").groupBy("cell")
    return grouped_by_cell.applyInArrow(
        similarities, "code_a string, code_b string, similarity double"
    )
